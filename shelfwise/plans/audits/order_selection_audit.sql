-- uses: transaction_lines
SELECT po_number,
       (SELECT count(*) FROM purchase_orders o WHERE o.po_number = s.po_number) AS order_count,
       (SELECT count(item) FROM transaction_lines l WHERE l.po_number = s.po_number) AS line_count,
       CASE WHEN po_number NOT IN (SELECT po_number FROM purchase_orders) THEN 'unknown'
            WHEN po_number IN (SELECT po_number FROM transaction_lines WHERE item IS NOT NULL)
                THEN 'ok'
            ELSE 'no_lines' END AS verdict,
       (SELECT min(o.po_number) FROM purchase_orders o
        WHERE upper(trim(o.po_number, ' ')) = upper(trim(s.po_number, ' '))
          AND s.po_number NOT IN (SELECT po_number FROM purchase_orders)) AS suggestion
FROM (SELECT DISTINCT po_number FROM selected_orders WHERE po_number IS NOT NULL) s
