-- uses: current_items
WITH counted AS (
    SELECT item, bin_loc,
           list_filter([stock, committed, on_order, available], lambda n: isfinite(n)) AS counts,
           CASE WHEN len(counts) = 4 THEN list_sum(CAST(counts AS DECIMAL(28, 6)[])) END AS total
    FROM current_items
    WHERE is_active
)
SELECT item, bin_loc, CAST(total AS DOUBLE) AS count_sum,
       NOT list_contains(counts, 0) AS all_nonzero,
       total IS DISTINCT FROM 0 AND bin_loc IS DISTINCT FROM 'O/S' AS sum_rule
FROM counted
WHERE all_nonzero OR sum_rule
