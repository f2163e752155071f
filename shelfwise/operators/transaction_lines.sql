-- The lines that order goods; qty is the quantity at six decimals, 0 where it is missing.
-- uses: dated_orders
SELECT * EXCLUDE (line),
       line.item.number AS item,
       line.quantity AS quantity,
       CAST(CASE WHEN isfinite(line.quantity) THEN line.quantity ELSE 0 END AS DECIMAL(28, 6))
           AS qty
FROM (
    SELECT * EXCLUDE (order_lines),
           unnest(order_lines) AS line,
           CAST(generate_subscripts(order_lines, 1) AS INTEGER) AS line_no
    FROM dated_orders
)
WHERE line.line_type = 'Transaction'
