-- The metrics of each item whose latest record is planned.
-- uses: current_items, reorder_metrics
SELECT plan.*, CAST(plan.stock AS DECIMAL(28, 6)) AS exact_stock, bale_qty
FROM reorder_metrics plan
JOIN current_items latest
    ON latest.item = plan.item AND latest.item_name = plan.item_name AND known_stock = plan.stock
WHERE is_planned
