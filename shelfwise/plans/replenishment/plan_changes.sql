-- uses: reorder_metrics
WITH old AS (
    SELECT item,
           CAST(round_even(CAST(trunc(sum(qty)) AS BIGINT) / count(*) FILTER (qty > 0), 0)
               AS BIGINT)
               AS average
    FROM monthly_demand
    WHERE month < (SELECT date_trunc('month', end_ts) FROM report_window)
    GROUP BY item
    HAVING max(qty) > 0
)
SELECT item, item_name, stock,
       3 * coalesce(average, 0) AS old_reorder_qty,
       reorder_qty AS new_reorder_qty,
       reorder_qty - old_reorder_qty AS reorder_change,
       coalesce(round_even(stock / nullif(average, 0), 0), 0) + 0.0 AS old_months_supply,
       months_supply AS new_months_supply,
       CASE WHEN average IS NULL THEN 'started' WHEN reorder_change > 0 THEN 'up' ELSE 'down' END
           AS change
FROM reorder_metrics LEFT JOIN old USING (item)
WHERE reorder_change <> 0
