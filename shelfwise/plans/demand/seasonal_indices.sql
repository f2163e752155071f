-- uses: gapless_demand
WITH spans AS (
    SELECT * FROM gapless_demand QUALIFY max(qty) OVER (PARTITION BY item ORDER BY month) > 0
), means AS (
    SELECT item, CAST(month(month) AS INTEGER) AS month_no, count(*) AS observations,
           avg(greatest(qty, 0)) AS mean_qty
    FROM spans
    GROUP BY ALL
)
SELECT *, mean_qty / avg(mean_qty) OVER (PARTITION BY item) AS seasonal_index
FROM means
QUALIFY sum(observations) OVER (PARTITION BY item) >= 24
