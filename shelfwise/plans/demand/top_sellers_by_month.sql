-- uses: monthly_demand
WITH placed AS (
    SELECT month, item, qty, row_number() OVER (PARTITION BY month ORDER BY qty DESC, item)
        AS place,
           qty / sum(qty) OVER (PARTITION BY month) AS share
    FROM monthly_demand
    WHERE qty > 0
)
SELECT now.month, CAST(now.place AS INTEGER) AS place, now.item,
       CAST(now.qty AS DOUBLE) AS quantity,
       now.share, before.place AS previous_place
FROM placed now
LEFT JOIN placed before ON before.item = now.item AND before.month = now.month - INTERVAL 1 MONTH
WHERE now.place <= 20
