-- uses: order_versions
SELECT page_id, position, CAST(line_no AS INTEGER) AS line_no, fetched_at,
       uid, po_number, comment, promised_date, memo, ship_via,
       order_lines[line_no].line_type AS line_type,
       order_lines[line_no].item.number AS item,
       order_lines[line_no].quantity AS quantity
FROM (
    SELECT *, unnest(if(len(order_lines) > 0, generate_series(1, len(order_lines)), [0])) AS line_no
    FROM order_versions
    WHERE page_id IS NOT NULL
)
