-- uses: current_items
SELECT coalesce(bin_zone, 'all') AS zone,
       count(*) AS item_count,
       count(*) FILTER (coalesce(wholesale, 0) = 0) AS unpriced_items,
       coalesce(sum(stock), 0) AS units,
       coalesce(sum(stock * wholesale), 0) AS wholesale_value,
       coalesce(sum(stock * per_bale), 0) AS bale_value
FROM (
    SELECT *, if(regexp_matches(bin_loc, '^[A-Za-z][0-9]'), upper(bin_loc[1]), 'other') AS bin_zone
    FROM current_items
    WHERE is_listed AND known_stock > 0
)
GROUP BY ROLLUP (bin_zone)
