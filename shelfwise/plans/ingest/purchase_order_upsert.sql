-- uses: order_versions
WITH newest AS (
    SELECT * FROM order_versions
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY fetched_at DESC NULLS LAST, page_id DESC, position DESC
    ) = 1
)
SELECT uid, CAST(line_no AS INTEGER) AS line_no, po_number, promised_date,
       line.item.number AS item, nullif(line.quantity, 'NaN') AS quantity, fetched_at
FROM (
    SELECT *, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS line_no
    FROM newest
)
WHERE line.line_type = 'Transaction'
