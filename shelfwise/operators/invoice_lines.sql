-- Both sales exports stacked; qty is the quantity at six decimals, 0 where it is missing.
SELECT *,
       CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
       CAST(CASE WHEN isfinite(quantity) THEN quantity ELSE 0 END AS DECIMAL(28, 6)) AS qty
FROM (
    SELECT 'history' AS source, * FROM invoice_history
    UNION ALL BY NAME
    SELECT 'recent' AS source, * FROM invoice_recent
)
