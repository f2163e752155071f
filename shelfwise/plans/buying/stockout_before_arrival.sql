-- uses: current_plan, transaction_lines
WITH next_orders AS (
    SELECT item, arrival AS next_arrival, po_number
    FROM transaction_lines
    WHERE arrival >= DATE '2024-09-16' AND isfinite(quantity) AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY arrival, po_number) = 1
)
SELECT item, stock, avg_per_month,
       CAST(CAST(greatest(exact_stock, 0) * 30000000 AS HUGEINT)
            // (nullif(avg_per_month, 0) * 1000000) AS BIGINT) AS cover_days,
       next_arrival, po_number,
       coalesce(next_arrival - DATE '2024-09-16', 90) - cover_days AS gap_days
FROM current_plan LEFT JOIN next_orders USING (item)
WHERE avg_per_month > 0 AND gap_days > 0
