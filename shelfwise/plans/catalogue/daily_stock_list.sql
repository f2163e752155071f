-- uses: page_items
SELECT * EXCLUDE (uid)
FROM (
    SELECT DISTINCT uid, CAST(fetched_at AS DATE) AS list_date, item, item_name,
           stock, committed, on_order, available, coalesce(bin_loc, 'None') AS bin_loc, barcode,
           '$' || wholesale AS wholesale_price, bale_qty,
           '$' || if(regexp_matches(item, 'PACK [PS]') OR contains(item_name, 'Stand'),
                     wholesale, CAST(printf('%.2f', wholesale * 0.75) AS DOUBLE)) AS bale_price
    FROM page_items
    WHERE is_active AND item LIKE '23-%' AND item NOT LIKE '23-X%'
)
