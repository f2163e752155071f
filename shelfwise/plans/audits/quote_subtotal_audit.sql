WITH banded AS (
    SELECT *,
           max(row_no) FILTER (c4 IS NULL AND c1 IS NOT NULL)
               OVER (PARTITION BY source_file ORDER BY row_no) AS band_row,
           CASE WHEN regexp_full_match(c4, ' *-?[0-9]{1,15}(\.[0-9]+)? *')
                THEN CAST(c4 AS DECIMAL(28, 6)) END AS amount
    FROM quote_report
    WHERE row_no > 11
), bands AS (
    SELECT source_file, band_row, arg_min(c1, row_no) AS item,
           count(amount) FILTER (c5 IS NOT NULL) AS detail_lines,
           coalesce(sum(amount) FILTER (c5 IS NOT NULL), 0) AS detail,
           arg_max(amount, row_no) FILTER (c3 = 'Total:' AND c5 IS NULL) AS stated
    FROM banded
    WHERE band_row IS NOT NULL
    GROUP BY source_file, band_row
)
SELECT source_file, band_row, item, detail_lines,
       CAST(detail AS DOUBLE) AS detail_qty, CAST(stated AS DOUBLE) AS stated_qty,
       CASE WHEN stated IS NULL THEN 'no_total' WHEN stated = detail THEN 'ok' ELSE 'mismatch' END
           AS verdict
FROM bands
