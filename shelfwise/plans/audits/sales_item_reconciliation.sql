-- uses: flat_items, monthly_demand
WITH listed AS (
    SELECT DISTINCT item, item_name, nullif(stock, 'NaN') AS stock, is_listed
    FROM flat_items WHERE is_listed
)
SELECT item, item_name, stock, month, CAST(qty AS DOUBLE) AS quantity,
       CASE WHEN month IS NULL THEN 'catalogue_only' WHEN is_listed THEN 'both'
           ELSE 'sales_only' END
           AS status
FROM monthly_demand FULL JOIN listed USING (item)
