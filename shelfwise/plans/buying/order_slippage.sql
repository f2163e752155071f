-- uses: order_versions
WITH dated AS (
    SELECT *, TRY_CAST(promised_date[:10] AS DATE) AS promised
    FROM order_versions
    WHERE regexp_matches(promised_date, '^\d{4}-\d\d-\d\d') AND promised_date >= '0001'
), steps AS (
    SELECT uid, po_number, promised, row_number() OVER in_time AS step,
           lag(promised) OVER in_time AS previous
    FROM dated
    WHERE uid IS NOT NULL AND promised IS NOT NULL
    WINDOW in_time AS (PARTITION BY uid ORDER BY fetched_at NULLS FIRST, page_id, position)
)
SELECT uid, arg_max_null(po_number, step) AS po_number,
       arg_min(promised, step) AS first_promised, arg_max(promised, step) AS last_promised,
       count(*) FILTER (promised <> previous) AS moves,
       count(*) FILTER (promised > previous) AS delays,
       CAST(last_promised - first_promised AS INTEGER) AS slip_days
FROM steps
GROUP BY uid
HAVING moves > 0
