-- uses: gapless_demand, transaction_lines
WITH leads AS (
    SELECT item, avg(lead_days) AS lead_days
    FROM (SELECT DISTINCT item, uid, lead_days FROM transaction_lines WHERE lead_days IS NOT NULL)
    GROUP BY item
), spreads AS (
    SELECT item, avg(greatest(qty, 0)) AS mean_qty, stddev_pop(greatest(qty, 0)) AS stddev_qty
    FROM gapless_demand
    GROUP BY item
)
SELECT *, 1.65 * stddev_qty * sqrt(lead_days / 30) AS safety_stock,
       mean_qty * lead_days / 30 + safety_stock AS reorder_point
FROM leads JOIN spreads USING (item)
