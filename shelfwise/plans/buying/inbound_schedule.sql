-- uses: transaction_lines, quoted_lines
WITH entries(source, item, arrival, document, ship_via, qty) AS (
    SELECT 'order', item, arrival, uid, ship_via, qty FROM transaction_lines
    UNION ALL
    SELECT 'quote', item, arrival, label, ship_via, quantity
    FROM quoted_lines WHERE label IS NOT NULL
)
SELECT CAST(date_trunc('week', arrival) AS DATE) AS week, source,
       coalesce(nullif(upper(trim(ship_via, ' ')), ''), 'UNKNOWN') AS container,
       count(DISTINCT document) AS documents, count(DISTINCT item) AS item_count,
       CAST(sum(qty) AS DOUBLE) AS quantity
FROM entries
WHERE item IS NOT NULL AND arrival >= DATE '2024-09-16'
GROUP BY ALL
