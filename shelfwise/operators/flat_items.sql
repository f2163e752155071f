-- Catalogue records with their custom fields unwrapped and their prices read.
SELECT *,
       CASE WHEN custom_field1 IS NULL THEN '' ELSE custom_field1.value END AS bin_loc,
       CASE WHEN custom_field2 IS NULL THEN '' ELSE custom_field2.value END AS barcode,
       CASE WHEN custom_field3 IS NULL THEN '' ELSE custom_field3.value END AS bale_qty,
       custom_list2.value AS price_text,
       nullif(regexp_extract(price_text, '0|[0-9]{1,5}[.]?[0-9]{1,5}'), '') AS price_token,
       CASE WHEN price_text IS NULL THEN 0 ELSE CAST(price_token AS DOUBLE) END AS wholesale,
       CASE WHEN contains(item, 'PACK P') OR contains(item, 'PACK S')
                 OR contains(item_name, 'Stand')
            THEN wholesale
            ELSE CAST(printf('%.2f', wholesale * 0.75) AS DOUBLE) END AS per_bale,
       is_active AND item LIKE '23-%' AND item NOT LIKE '23-X%' AS is_listed,
       is_listed AND item_name IS NOT NULL AND item NOT LIKE '23-x%' AS is_planned,
       CASE WHEN isfinite(stock) THEN stock ELSE 0 END AS known_stock
FROM item_records
