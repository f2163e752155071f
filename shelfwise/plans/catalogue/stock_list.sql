-- uses: flat_items
SELECT * EXCLUDE (uid)
FROM (
    SELECT DISTINCT uid, item, item_name,
           nullif(stock, 'NaN') AS stock, nullif(committed, 'NaN') AS committed,
           nullif(on_order, 'NaN') AS on_order, nullif(available, 'NaN') AS available,
           coalesce(bin_loc, 'None') AS bin_loc, barcode,
           '$' || wholesale AS wholesale_price, bale_qty, '$' || per_bale AS bale_price
    FROM flat_items
    WHERE is_listed
)
