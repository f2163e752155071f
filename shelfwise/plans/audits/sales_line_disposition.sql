-- uses: invoice_lines
SELECT source, coalesce(strftime(invoice_ts, '%Y-%m'), 'none') AS month, reason,
       count(*) AS line_count,
       count(*) FILTER (quantity IS NULL OR NOT isfinite(quantity)) AS missing_quantities,
       CAST(sum(qty) AS DOUBLE) AS quantity
FROM (
    SELECT * EXCLUDE (month), CASE
        WHEN item IS NULL THEN 'no_item'
        WHEN invoice_ts IS NULL THEN 'no_date'
        WHEN invoice_ts < (SELECT start_ts FROM report_window)
          OR invoice_ts > (SELECT end_ts FROM report_window) THEN 'outside_window'
        WHEN item NOT IN (SELECT item FROM item_records) THEN 'unknown_item'
        WHEN item NOT LIKE '23-%' THEN 'other_family'
        WHEN item LIKE '23-X%' OR item LIKE '23-x%' THEN 'excluded_prefix'
        WHEN item NOT IN (SELECT item FROM item_records WHERE is_active) THEN 'inactive'
        WHEN item NOT IN (SELECT item FROM item_records WHERE is_active AND item_name IS NOT NULL)
            THEN 'unnamed'
        ELSE 'counted' END AS reason
    FROM invoice_lines
)
GROUP BY ALL
