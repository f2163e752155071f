-- uses: current_items, transaction_lines
WITH stocks AS (
    SELECT item, CAST(known_stock AS DECIMAL(28, 6)) AS stock FROM current_items
), deliveries AS (
    SELECT item, arrival, sum(qty) AS delivered
    FROM transaction_lines
    WHERE qty > 0 AND arrival < DATE '2024-09-16'
    GROUP BY ALL
), layers AS (
    SELECT item, arrival, delivered,
           least(delivered,
                 stock + delivered - sum(delivered) OVER (PARTITION BY item ORDER BY arrival DESC))
               AS held
    FROM deliveries JOIN stocks USING (item)
    UNION ALL
    SELECT item, NULL, NULL, stock - coalesce(sum(delivered), 0)
    FROM stocks LEFT JOIN deliveries USING (item)
    GROUP BY item, stock
)
SELECT item,
       CAST(row_number() OVER (PARTITION BY item ORDER BY arrival DESC NULLS LAST) AS INTEGER)
           AS layer,
       arrival, CAST(DATE '2024-09-16' - arrival AS INTEGER) AS age_days,
       CAST(delivered AS DOUBLE) AS delivered_qty, CAST(held AS DOUBLE) AS held_qty
FROM layers
WHERE held > 0
