-- The matching step by step: a pile of unreturned goods, in which each purchase has its height.
-- uses: period_lines
WITH RECURSIVE nets AS (
    SELECT item, customer_no AS customer, month, sum(qty) AS net,
           row_number() OVER (PARTITION BY item, customer_no ORDER BY month) AS step
    FROM period_lines
    GROUP BY item, customer_no, month
), piles AS (
    SELECT *, CAST(0 AS DECIMAL(38, 6)) AS below FROM nets WHERE step = 1
    UNION ALL
    SELECT nets.*, greatest(below + piles.net, 0)
    FROM piles
    JOIN nets
        ON nets.item = piles.item AND nets.step = piles.step + 1
        AND nets.customer IS NOT DISTINCT FROM piles.customer
), outcomes AS (
    SELECT *, greatest(min(below + net) OVER from_then_on - below, 0) AS kept
    FROM piles
    WINDOW from_then_on AS (PARTITION BY item, customer ORDER BY step DESC)
)
SELECT item, month, CAST(sum(net) AS DOUBLE) AS booked_qty,
       CAST(sum(greatest(net, 0) - kept) AS DOUBLE) AS cancelled_qty,
       CAST(sum(kept) AS DOUBLE) AS restated_qty,
       CAST(sum(greatest(-net - below, 0)) AS DOUBLE) AS unmatched_qty
FROM outcomes
GROUP BY item, month
