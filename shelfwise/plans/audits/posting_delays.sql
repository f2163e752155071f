-- uses: invoice_lines
SELECT month, count(*) AS line_count, CAST(sum(qty) AS DOUBLE) AS quantity,
       count(*) FILTER (posted_at >= month + INTERVAL 1 MONTH) AS late_lines,
       CAST(sum(if(posted_at >= month + INTERVAL 1 MONTH, qty, 0)) AS DOUBLE) AS late_qty,
       CAST(greatest(CAST(max(posted_at) AS DATE) - last_day(month), 0) AS INTEGER)
           AS days_until_complete
FROM invoice_lines
WHERE item IS NOT NULL AND invoice_ts IS NOT NULL AND posted_at IS NOT NULL
GROUP BY month
