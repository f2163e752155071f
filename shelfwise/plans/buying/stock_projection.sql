-- uses: current_plan, transaction_lines
WITH RECURSIVE due AS (
    SELECT item, date_sub('month', DATE '2024-09-16', arrival) + 1 AS period, sum(qty) AS qty
    FROM transaction_lines
    WHERE arrival >= DATE '2024-09-16'
    GROUP BY ALL
), rolled(item, period, opening, arrivals, demand, balance) AS (
    SELECT item, 0, CAST(0 AS DECIMAL(38, 6)), CAST(0 AS DECIMAL(38, 6)),
           greatest(avg_per_month, 0),
           CAST(exact_stock AS DECIMAL(38, 6))
    FROM current_plan
    UNION ALL
    SELECT rolled.item, rolled.period + 1, greatest(balance, 0), coalesce(qty, 0), demand,
           greatest(balance, 0) + coalesce(qty, 0) - demand
    FROM rolled LEFT JOIN due ON due.item = rolled.item AND due.period = rolled.period + 1
    WHERE rolled.period < 6
)
SELECT item, period, CAST(opening AS DOUBLE) AS opening, CAST(arrivals AS DOUBLE) AS arrivals,
       demand, CAST(greatest(balance, 0) AS DOUBLE) AS closing,
       CAST(greatest(-balance, 0) AS DOUBLE) AS lost_qty
FROM rolled
WHERE period > 0
