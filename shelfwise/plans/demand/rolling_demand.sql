-- uses: gapless_demand
SELECT item, month, CAST(qty AS DOUBLE) AS quantity,
       CAST(sum(qty) OVER (by_month ROWS 2 PRECEDING) AS DOUBLE) AS trailing_3,
       CAST(sum(qty) OVER (by_month ROWS 11 PRECEDING) AS DOUBLE) AS trailing_12,
       CAST(lag(qty, 12) OVER by_month AS DOUBLE) AS year_ago,
       CASE WHEN year_ago > 0 THEN (quantity - year_ago) / year_ago END AS growth
FROM gapless_demand
WINDOW by_month AS (PARTITION BY item ORDER BY month)
