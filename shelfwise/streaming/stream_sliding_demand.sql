-- uses: invoice_lines
SELECT item, window_start, window_start + 28 AS window_end,
       CAST(sum(qty) AS DOUBLE) AS quantity, count(*) AS line_count
FROM (
    SELECT item, qty,
           CAST(date_trunc('week', invoice_ts) AS DATE) - unnest([0, 7, 14, 21]) AS window_start
    FROM invoice_lines
    WHERE source = 'recent' AND item IS NOT NULL AND invoice_ts IS NOT NULL
)
GROUP BY item, window_start
