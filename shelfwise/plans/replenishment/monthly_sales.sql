-- uses: monthly_demand
SELECT item, month, CAST(year(month) AS INTEGER) AS year, strftime(month, '%b-%Y') AS month_label,
       CAST(qty AS DOUBLE) AS quantity, line_count
FROM monthly_demand
