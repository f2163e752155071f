-- uses: invoice_lines
SELECT item, month,
       count(*) FILTER (source = 'history') AS history_lines,
       count(*) FILTER (source = 'recent') AS recent_lines,
       CAST(sum(qty) AS DOUBLE) AS quantity
FROM invoice_lines line
WHERE invoice_ts IS NOT NULL
  AND (source = 'recent' OR NOT EXISTS (
      SELECT 1 FROM invoice_recent newer
      WHERE CAST(newer.invoice_ts AS DATE) = CAST(line.invoice_ts AS DATE)
  ))
GROUP BY item, month
