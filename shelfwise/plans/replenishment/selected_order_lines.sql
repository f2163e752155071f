-- uses: transaction_lines
SELECT uid, line_no, po_number, item, nullif(quantity, 'NaN') AS quantity, caption
FROM transaction_lines
WHERE is_selected
