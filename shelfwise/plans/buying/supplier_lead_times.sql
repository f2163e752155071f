-- uses: dated_orders
WITH grouped AS (
    SELECT supplier, container, count(*) AS order_count, count(lead_days) AS timed_orders,
           list(CAST(lead_days AS INTEGER) ORDER BY lead_days NULLS LAST) AS leads,
           avg(arrival - departure) FILTER (arrival >= departure) AS mean_transit_days
    FROM dated_orders
    GROUP BY supplier, container
)
SELECT supplier, container, order_count, timed_orders,
       leads[(timed_orders + 1) // 2] AS median_days,
       leads[(9 * timed_orders + 9) // 10] AS p90_days,
       mean_transit_days
FROM grouped
