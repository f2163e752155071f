-- uses: current_plan
WITH last_sales AS (
    SELECT item, max(invoice_ts) AS last_sale_ts,
           date_diff('month', max(invoice_ts), (SELECT end_ts FROM report_window)) < 12 AS alive
    FROM invoice_lines
    WHERE isfinite(quantity) AND quantity > 0 AND invoice_ts <= (SELECT end_ts FROM report_window)
    GROUP BY item
)
SELECT item, if(alive, 'excess', 'dead') AS status, stock, avg_per_month, last_sale_ts,
       if(alive, CAST(exact_stock - 12 * greatest(avg_per_month, 0) AS DOUBLE), stock)
           AS surplus_qty
FROM current_plan LEFT JOIN last_sales USING (item)
WHERE stock > 0 AND surplus_qty > 0
