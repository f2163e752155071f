-- uses: current_plan, transaction_lines
WITH needs AS (
    SELECT item, stock, reorder_qty, bale_qty, coalesce(coming, 0) AS incoming,
           reorder_qty - exact_stock - incoming AS short
    FROM current_plan
    LEFT JOIN (SELECT item, sum(qty) AS coming
        FROM transaction_lines WHERE is_selected GROUP BY item)
        USING (item)
)
SELECT item, stock, reorder_qty, CAST(incoming AS DOUBLE) AS incoming_qty,
       CAST(short AS DOUBLE) AS shortfall,
       CASE WHEN regexp_full_match(bale_qty, ' *[0-9]{1,9} *') AND TRY_CAST(bale_qty AS BIGINT) > 0
            THEN CAST(bale_qty AS BIGINT) ELSE 1 END AS bale_size,
       CAST(ceil(shortfall / bale_size) AS BIGINT) AS bales,
       bales * bale_size AS buy_qty
FROM needs
WHERE short > 0
