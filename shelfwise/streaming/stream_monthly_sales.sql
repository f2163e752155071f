-- uses: invoice_lines
SELECT item, month, CAST(sum(qty) AS DOUBLE) AS quantity, count(*) AS line_count,
       max(invoice_ts) AS last_invoice_ts
FROM invoice_lines
WHERE source = 'recent' AND item IS NOT NULL AND invoice_ts IS NOT NULL
GROUP BY item, month
