-- uses: period_lines
SELECT item, CAST(sum(greatest(qty, 0)) AS DOUBLE) AS sold_qty,
       CAST(sum(greatest(-qty, 0)) AS DOUBLE) AS returned_qty,
       count(*) FILTER (is_return) AS return_lines,
       returned_qty / nullif(sold_qty, 0) AS return_rate,
       count(DISTINCT month) FILTER (is_return AND month_qty <= 0) AS wiped_months,
       max(invoice_ts) FILTER (is_return) AS last_return_ts
FROM (
    SELECT *, isfinite(quantity) AND quantity < 0 AS is_return,
           sum(qty) OVER (PARTITION BY item, month) AS month_qty
    FROM period_lines
)
GROUP BY item
HAVING return_lines > 0
