-- The invoice lines that count as demand.
-- uses: invoice_lines
SELECT *
FROM invoice_lines
WHERE item IS NOT NULL
  AND invoice_ts >= (SELECT start_ts FROM report_window)
  AND invoice_ts <= (SELECT end_ts FROM report_window)
