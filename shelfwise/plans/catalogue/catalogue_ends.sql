-- uses: current_items
WITH placed AS (
    SELECT item, item_name, is_active,
           CAST(row_number() OVER (ORDER BY item) AS INTEGER) AS up,
           CAST(row_number() OVER (ORDER BY item DESC) AS INTEGER) AS down
    FROM current_items
    WHERE item LIKE '23-%'
)
SELECT 'asc' AS direction, up AS position, item, item_name, down <= 1000 AS in_both
FROM placed WHERE up <= 1000 AND is_active
UNION ALL
SELECT 'desc', down, item, item_name, up <= 1000
FROM placed WHERE down <= 1000 AND is_active
