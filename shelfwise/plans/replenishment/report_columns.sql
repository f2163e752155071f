-- The report's number columns, left to right; item and item_name come before them.
-- uses: dated_orders, sales_matrix, quote_matrix
WITH headings(place, section, label, caption) AS (
    SELECT 0, 'stock', 'stock', 'stock'
    UNION SELECT 1, 'order', po_number, min(caption)
        FROM dated_orders WHERE is_selected GROUP BY ALL
    UNION SELECT 2, 'month', strftime(month, '%Y-%m'), strftime(month, '%Y-%m') FROM sales_matrix
    UNION SELECT 2 + no, 'metric', name, name
          FROM unnest(['total_sales', 'active_months', 'avg_per_month', 'months_supply',
                       'reorder_qty']) WITH ORDINALITY metrics(name, no)
    UNION SELECT 8, 'quote', label, label FROM quote_matrix
)
SELECT CAST(2 + row_number() OVER (ORDER BY place, label) AS INTEGER) AS column_no,
       section, label, caption
FROM headings
