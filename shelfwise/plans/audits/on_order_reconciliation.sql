-- uses: current_items, transaction_lines
WITH counted AS (
    SELECT item,
           CAST(list_transform([stock, committed, on_order, available],
                               lambda n: if(isfinite(n), n, 0)) AS DECIMAL(28, 6)[]) AS counts,
           (SELECT coalesce(sum(qty), 0) FROM transaction_lines line
            WHERE line.item = current_items.item AND arrival >= DATE '2024-09-16') AS coming
    FROM current_items
)
SELECT item, CAST(counts[3] AS DOUBLE) AS on_order, CAST(coming AS DOUBLE) AS open_qty,
       CAST(counts[3] - coming AS DOUBLE) AS order_gap,
       CAST(counts[4] - (counts[1] - counts[2] + counts[3]) AS DOUBLE) AS balance_gap
FROM counted
WHERE order_gap <> 0 OR balance_gap <> 0
