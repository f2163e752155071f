-- uses: monthly_demand, current_items
WITH valued AS (
    SELECT item, CAST(sum(qty) AS DECIMAL(20, 6)) * CAST(price_token AS DECIMAL(15, 5)) AS worth
    FROM monthly_demand JOIN current_items USING (item)
    GROUP BY item, price_token
), ranked AS (
    SELECT *, row_number() OVER by_worth AS place, sum(worth) OVER by_worth AS running,
           sum(worth) OVER () AS total
    FROM valued
    WHERE worth > 0
    WINDOW by_worth AS (ORDER BY worth DESC, item)
)
SELECT item, CAST(worth AS DOUBLE) AS sales_value, place, running / total AS cumulative_share,
       CASE WHEN (running - worth) * 100 < total * 80 THEN 'A'
            WHEN (running - worth) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc
FROM ranked
