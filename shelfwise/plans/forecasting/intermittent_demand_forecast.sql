-- uses: monthly_demand
WITH histories AS (
    SELECT item, list(CAST(qty AS DOUBLE) ORDER BY month) AS sizes,
           list(CAST(wait AS DOUBLE) ORDER BY month)[2:] AS waits
    FROM (
        SELECT *, date_diff('month', lag(month) OVER (PARTITION BY item ORDER BY month), month)
            AS wait
        FROM monthly_demand
        WHERE qty > 0
    )
    GROUP BY item
    HAVING count(*) > 1
)
SELECT item, len(sizes) AS active_months,
       list_reduce(sizes, lambda level, next: 0.9 * level + 0.1 * next) AS demand_size,
       list_reduce(waits, lambda level, next: 0.9 * level + 0.1 * next) AS demand_interval,
       demand_size / demand_interval AS monthly_rate,
       3 * monthly_rate AS forecast_qty
FROM histories
