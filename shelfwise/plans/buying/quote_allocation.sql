-- uses: net_reorder_proposal, quoted_lines
WITH offers AS (
    SELECT item, label, min(arrival) AS eta, CAST(trunc(avg(quantity)) AS BIGINT) AS offered_qty
    FROM quoted_lines
    WHERE label IS NOT NULL
    GROUP BY item, label
    HAVING offered_qty > 0
), taken AS (
    SELECT item, CAST(row_number() OVER in_turn AS INTEGER) AS step, label, eta, offered_qty,
           CAST(least(offered_qty, buy_qty + offered_qty - sum(offered_qty) OVER in_turn) AS BIGINT)
               AS take_qty
    FROM net_reorder_proposal JOIN offers USING (item)
    WINDOW in_turn AS (PARTITION BY item ORDER BY eta NULLS LAST, label)
    QUALIFY take_qty > 0
)
SELECT * FROM taken
UNION ALL
SELECT item, CAST(count(step) + 1 AS INTEGER), NULL, NULL, NULL,
       CAST(buy_qty - coalesce(sum(take_qty), 0) AS BIGINT) AS uncovered
FROM net_reorder_proposal LEFT JOIN taken USING (item)
GROUP BY item, buy_qty
HAVING uncovered > 0
