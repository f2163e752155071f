-- uses: flat_items, transaction_lines, quoted_lines
WITH supply(source, item, qty) AS (
    SELECT 'order', item, qty FROM transaction_lines WHERE is_selected
    UNION ALL SELECT 'quote', item, quantity FROM quoted_lines WHERE label IS NOT NULL
), totals AS (
    SELECT source, item, CAST(sum(qty) AS DOUBLE) AS quantity, count(*) AS line_count
    FROM supply
    WHERE item IS NOT NULL AND item NOT IN (SELECT item FROM flat_items WHERE is_planned)
    GROUP BY source, item
)
SELECT source, item,
       CASE WHEN item NOT IN (SELECT item FROM flat_items) THEN 'unknown_item'
            WHEN item NOT LIKE '23-%' THEN 'other_family'
            WHEN item ILIKE '23-x%' THEN 'excluded_prefix'
            WHEN item IN (SELECT item FROM flat_items WHERE is_active) THEN 'unnamed'
            ELSE 'inactive' END AS reason,
       quantity, line_count
FROM totals
