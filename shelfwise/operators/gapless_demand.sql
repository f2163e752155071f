-- Each item's demand in every month from that of its first line to the period's last.
-- uses: monthly_demand
SELECT item, month, coalesce(qty, 0) AS qty
FROM (
    SELECT item,
           CAST(unnest(generate_series(
               CAST(min(month) AS TIMESTAMP), (SELECT end_ts FROM report_window), INTERVAL 1 MONTH
           )) AS DATE) AS month
    FROM monthly_demand
    GROUP BY item
)
LEFT JOIN monthly_demand USING (item, month)
