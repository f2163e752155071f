-- The latest record of each item number.
-- uses: flat_items
SELECT * FROM flat_items QUALIFY record_no = max(record_no) OVER (PARTITION BY item)
