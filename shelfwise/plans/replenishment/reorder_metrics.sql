-- uses: flat_items, monthly_demand
WITH totals AS (
    SELECT item, item_name, stock,
           CAST(trunc(coalesce(sum(qty), 0)) AS BIGINT) AS total_sales,
           count(*) FILTER (qty > 0) AS active_months
    FROM (SELECT DISTINCT item, item_name, known_stock AS stock FROM flat_items WHERE is_planned)
    LEFT JOIN monthly_demand USING (item)
    GROUP BY item, item_name, stock
)
SELECT *,
       CAST(if(active_months = 0, 0, round_even(total_sales / active_months, 0)) AS BIGINT)
           AS avg_per_month,
       if(avg_per_month = 0, 0, round_even(stock / avg_per_month, 0)) + 0.0 AS months_supply,
       3 * avg_per_month AS reorder_qty
FROM totals
