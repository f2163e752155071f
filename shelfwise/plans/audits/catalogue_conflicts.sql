WITH fields AS (
    SELECT uid, record_no, item AS number, unnest(map_entries(MAP {
        'item': json_array(item),
        'item_name': json_array(item_name),
        'is_active': json_array(is_active),
        'stock': json_array(CAST(nullif(stock, 'NaN') + 0.0 AS VARCHAR)),
        'committed': json_array(CAST(nullif(committed, 'NaN') + 0.0 AS VARCHAR)),
        'on_order': json_array(CAST(nullif(on_order, 'NaN') + 0.0 AS VARCHAR)),
        'available': json_array(CAST(nullif(available, 'NaN') + 0.0 AS VARCHAR)),
        'custom_field1': json_array(custom_field1 IS NULL, custom_field1.value),
        'custom_field2': json_array(custom_field2 IS NULL, custom_field2.value),
        'custom_field3': json_array(custom_field3 IS NULL, custom_field3.value),
        'custom_list2': json_array(custom_list2 IS NULL, custom_list2.value),
        'custom_list3': json_array(custom_list3 IS NULL, custom_list3.value)
    }), recursive := true)
    FROM item_records
)
SELECT uid, key AS field, count(DISTINCT value) AS versions, count(*) AS records,
       arg_max(number, record_no) AS latest_item,
       min(record_no) FILTER (value <> original) AS changed_at
FROM (SELECT *, first(value) OVER (PARTITION BY uid, key ORDER BY record_no) AS original
    FROM fields)
GROUP BY uid, key
HAVING versions > 1
