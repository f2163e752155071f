-- uses: report_cells
SELECT item, item_name, stock,
       CAST(sum(CAST(if(section = 'order', amount, 0) AS DECIMAL(28, 6))) AS DOUBLE) AS ordered_qty,
       CAST(sum(CAST(if(section = 'month', amount, 0) AS DECIMAL(28, 6))) AS DOUBLE) AS sold_qty,
       total_sales, active_months, avg_per_month, months_supply, reorder_qty,
       sum(if(section = 'quote', amount, 0)) AS quoted_qty,
       (SELECT max(column_no) FROM report_columns) AS column_count
FROM reorder_metrics JOIN report_cells USING (item, item_name, stock)
GROUP BY ALL
