-- uses: transaction_lines
SELECT uid, item, amount AS quantity, po_number, count(*) AS copies, item_lines, item_qty
FROM (
    SELECT uid, item, po_number, if(isfinite(quantity), quantity, 0) + 0.0 AS amount,
           count(*) OVER same_item AS item_lines,
           CAST(sum(qty) OVER same_item AS DOUBLE) AS item_qty
    FROM transaction_lines
    WHERE item IS NOT NULL
    WINDOW same_item AS (PARTITION BY uid, item)
)
WHERE item_lines > 1
GROUP BY ALL
