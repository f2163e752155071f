-- The report's number cells in long form. Cells that are absent here are 0.
-- uses: reorder_metrics, order_matrix, quote_matrix, report_columns
WITH by_item(item, section, label, amount) AS (
    SELECT item, 'order', po_number, quantity FROM order_matrix
    UNION ALL SELECT item, 'month', strftime(month, '%Y-%m'), CAST(qty AS DOUBLE)
        FROM monthly_demand
    UNION ALL SELECT item, 'quote', label, mean_qty FROM quote_matrix
), cells AS (
    SELECT item, item_name, stock, section, label, amount
    FROM reorder_metrics JOIN by_item USING (item)
    UNION ALL
    SELECT item, item_name, stock, 'stock', 'stock', stock FROM reorder_metrics
    UNION ALL
    SELECT item, item_name, stock, 'metric', label, amount
    FROM reorder_metrics UNPIVOT (
        amount FOR label IN (total_sales, active_months, avg_per_month, months_supply, reorder_qty)
    )
)
SELECT item, item_name, stock, column_no, section, label, amount
FROM cells JOIN report_columns USING (section, label)
