-- uses: period_lines
SELECT CASE WHEN family IS NULL THEN 'total' WHEN year IS NULL THEN 'family'
            WHEN month_no IS NULL THEN 'year' ELSE 'month' END AS level,
       family, year, month_no, count(*) AS line_count, count(DISTINCT item) AS item_count,
       CAST(sum(greatest(qty, 0)) AS DOUBLE) AS sold_qty,
       CAST(sum(greatest(-qty, 0)) AS DOUBLE) AS returned_qty,
       CAST(sum(qty) AS DOUBLE) AS net_qty
FROM (
    SELECT item, qty, if(contains(item, '-'), split_part(item, '-', 1) || '-', 'none') AS family,
           CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month_no
    FROM period_lines
)
GROUP BY ROLLUP (family, year, month_no)
HAVING count(*) > 0
