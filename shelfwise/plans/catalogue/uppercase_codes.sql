-- DuckDB maps case letter by letter, so the sharp s is expanded by hand.
-- uses: current_items
SELECT *, count(*) OVER (PARTITION BY item_upper) AS spellings
FROM (
    SELECT item, upper(replace(item, 'ß', 'ss')) AS item_upper,
           upper(replace(bin_loc, 'ß', 'ss')) AS bin_upper
    FROM current_items
)
