-- Every version of every order: as stored (without a page), and as found in the readable pages.
SELECT * FROM purchase_orders
UNION ALL BY NAME
SELECT page_id, position, fetched_at,
       record ->> 'UID' AS uid,
       record ->> 'Number' AS po_number,
       record ->> 'Comment' AS comment,
       record ->> 'PromisedDate' AS promised_date,
       record ->> 'JournalMemo' AS memo,
       record ->> 'ShippingMethod' AS ship_via,
       list_transform(json_extract(record, '$.Lines[*]'), lambda line: {
           'line_type': line ->> 'Type',
           'item': {'number': line ->> '$.Item.Number'},
           'quantity': CAST(line ->> 'BillQuantity' AS DOUBLE)
       }) AS order_lines
FROM (
    SELECT page_id, fetched_at,
           unnest(records) AS record,
           CAST(generate_subscripts(records, 1) AS INTEGER) AS position
    FROM (SELECT *, if(json_valid(body), body, NULL) -> '$.Items[*]' AS records FROM order_pages)
)
