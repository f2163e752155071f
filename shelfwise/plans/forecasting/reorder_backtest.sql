-- uses: gapless_demand
WITH tried AS (
    SELECT month AS cutoff,
           3 * CAST(coalesce(round_even(
               CAST(trunc(sum(qty) OVER by_month) AS BIGINT)
               / nullif(count(*) FILTER (qty > 0) OVER by_month, 0), 0), 0) AS BIGINT) AS predicted,
           lead(qty, 1) OVER by_month + lead(qty, 2) OVER by_month + lead(qty, 3) OVER by_month
               AS actual
    FROM gapless_demand
    WINDOW by_month AS (PARTITION BY item ORDER BY month)
)
SELECT cutoff, count(*) AS item_count, CAST(sum(predicted) AS BIGINT) AS predicted_qty,
       CAST(sum(actual) AS DOUBLE) AS actual_qty,
       CAST(sum(abs(predicted - actual)) AS DOUBLE) AS abs_error,
       count(*) FILTER (predicted < actual) AS under_items,
       count(*) FILTER (predicted > actual) AS over_items
FROM tried
WHERE actual IS NOT NULL
GROUP BY cutoff
