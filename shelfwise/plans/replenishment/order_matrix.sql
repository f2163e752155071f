-- uses: transaction_lines
WITH lines AS (
    SELECT item, po_number, qty FROM transaction_lines WHERE is_selected AND item IS NOT NULL
), cells AS (
    SELECT item,
           unnest((SELECT list(DISTINCT po_number) FROM dated_orders WHERE is_selected))
               AS po_number
    FROM (SELECT DISTINCT item FROM lines)
)
SELECT item, po_number, CAST(dense_rank() OVER (ORDER BY po_number) AS INTEGER) AS column_no,
       CAST(coalesce(sum(qty), 0) AS DOUBLE) AS quantity, count(qty) AS line_count
FROM cells LEFT JOIN lines USING (item, po_number)
GROUP BY item, po_number
