-- uses: invoice_lines
WITH lines AS (
    SELECT item, month, qty, count(*) AS copies,
           least(count(*) FILTER (source = 'history'), count(*) FILTER (source = 'recent'))
               AS doubled
    FROM invoice_lines
    WHERE item IS NOT NULL AND invoice_ts IS NOT NULL
    GROUP BY item, month, qty, invoice_no, if(isfinite(quantity), quantity, NULL), invoice_ts,
             customer_no, memo
)
SELECT item, month, CAST(sum(doubled) AS BIGINT) AS doubled_lines,
       CAST(sum(qty * CAST(doubled AS INTEGER)) AS DOUBLE) AS doubled_qty,
       CAST(sum(qty * CAST(copies AS INTEGER)) AS DOUBLE) AS stacked_qty,
       CAST(sum(qty * CAST(copies - doubled AS INTEGER)) AS DOUBLE) AS corrected_qty
FROM lines
GROUP BY item, month
HAVING sum(doubled) > 0
