-- The records of the readable item pages, flattened, with their wholesale price read.
SELECT page_id, position, fetched_at,
       record ->> 'UID' AS uid,
       record ->> 'Number' AS item,
       record ->> 'Name' AS item_name,
       CAST(record ->> 'IsActive' AS BOOLEAN) AS is_active,
       CAST(record ->> 'QuantityOnHand' AS DOUBLE) AS stock,
       CAST(record ->> 'QuantityCommitted' AS DOUBLE) AS committed,
       CAST(record ->> 'QuantityOnOrder' AS DOUBLE) AS on_order,
       CAST(record ->> 'QuantityAvailable' AS DOUBLE) AS available,
       if((record ->> 'CustomField1') IS NULL, '', record ->> '$.CustomField1.Value') AS bin_loc,
       if((record ->> 'CustomField2') IS NULL, '', record ->> '$.CustomField2.Value') AS barcode,
       if((record ->> 'CustomField3') IS NULL, '', record ->> '$.CustomField3.Value') AS bale_qty,
       record ->> '$.CustomList2.Value' AS price_text,
       record ->> '$.CustomList3.Value' AS weight_text,
       if(price_text IS NULL, 0,
          TRY_CAST(regexp_extract(price_text, '0|[0-9]{1,5}[.]?[0-9]{1,5}') AS DOUBLE)) AS wholesale
FROM (
    SELECT page_id, fetched_at,
           unnest(records) AS record,
           CAST(generate_subscripts(records, 1) AS INTEGER) AS position
    FROM (SELECT *, if(json_valid(body), body, NULL) -> '$.Items[*]' AS records FROM item_pages)
)
