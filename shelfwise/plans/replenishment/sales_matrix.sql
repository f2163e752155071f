-- uses: flat_items, monthly_demand
WITH named AS (
    SELECT DISTINCT item FROM flat_items WHERE is_listed AND item_name IS NOT NULL
), cells AS (
    SELECT item,
           unnest((SELECT list(DISTINCT month) FROM monthly_demand JOIN named USING (item)))
               AS month
    FROM named
)
SELECT item, month, strftime(month, 'm_%Y_%m') AS column_name,
       CAST(dense_rank() OVER (ORDER BY month) AS INTEGER) AS column_no,
       CAST(coalesce(qty, 0) AS DOUBLE) AS quantity
FROM cells LEFT JOIN monthly_demand USING (item, month)
