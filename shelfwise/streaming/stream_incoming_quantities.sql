-- uses: purchase_order_upsert
SELECT item, CAST(date_trunc('month', TRY_CAST(promised_date[:10] AS DATE)) AS DATE) AS month,
       CAST(sum(CAST(if(isfinite(quantity), quantity, 0) AS DECIMAL(28, 6))) AS DOUBLE) AS quantity,
       count(DISTINCT uid) AS order_count
FROM purchase_order_upsert
WHERE item IS NOT NULL
  AND regexp_matches(promised_date, '^\d{4}-\d\d-\d\d')
  AND TRY_CAST(promised_date[:10] AS DATE) >= DATE '2024-09-16'
GROUP BY ALL
