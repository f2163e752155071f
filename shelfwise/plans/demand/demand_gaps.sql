-- uses: gapless_demand
WITH marked AS (
    SELECT *, count(*) FILTER (qty > 0) OVER by_month AS active_so_far,
           lag(qty) OVER by_month AS before, lead(qty) OVER by_month AS after
    FROM gapless_demand
    WINDOW by_month AS (PARTITION BY item ORDER BY month)
)
SELECT item, min(month) AS gap_start, max(month) AS gap_end,
       CAST(count(*) AS INTEGER) AS gap_months,
       CAST(arg_min(before, month) AS DOUBLE) AS qty_before,
       CAST(arg_max_null(after, month) AS DOUBLE) AS qty_after,
       qty_after IS NULL AS is_open
FROM marked
WHERE qty <= 0 AND active_so_far > 0
GROUP BY item, active_so_far
HAVING count(*) >= 3
