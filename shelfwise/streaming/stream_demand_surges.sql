-- uses: invoice_lines
WITH past AS (
    SELECT item, sum(qty) AS qty
    FROM invoice_lines
    WHERE source = 'history' AND invoice_ts IS NOT NULL
    GROUP BY item, month
), watched AS (
    SELECT item,
           3 * CAST(round_even(CAST(trunc(sum(qty)) AS BIGINT)
               / nullif(count(*) FILTER (qty > 0), 0), 0)
                    AS BIGINT) AS reorder_qty
    FROM past
    GROUP BY item
), running AS (
    SELECT item, month, invoice_ts,
           sum(qty) OVER (PARTITION BY item, month ORDER BY invoice_ts) AS sold
    FROM invoice_lines
    WHERE source = 'recent' AND invoice_ts IS NOT NULL AND qty > 0
)
SELECT item, month, reorder_qty, CAST(max(sold) AS DOUBLE) AS sold_qty,
       min(invoice_ts) AS crossed_at
FROM running JOIN watched USING (item)
WHERE reorder_qty > 0 AND sold > reorder_qty
GROUP BY item, month, reorder_qty
