-- uses: gapless_demand, reorder_points
WITH RECURSIVE steps AS (
    SELECT item, CAST(ceil(lead_days / 30) AS INTEGER) AS lead_months,
           row_number() OVER by_month - 1 AS step, greatest(qty, 0) AS demand,
           greatest(3 * CAST(coalesce(round_even(
               CAST(trunc(sum(qty) OVER by_month) AS BIGINT)
               / nullif(count(*) FILTER (qty > 0) OVER by_month, 0), 0), 0) AS BIGINT), 0) AS target
    FROM gapless_demand JOIN reorder_points USING (item)
    WINDOW by_month AS (PARTITION BY item ORDER BY month)
), replayed(item, step, balance, position, placed) AS (
    -- The position is the stock plus all outstanding orders; placed lists each month's order.
    SELECT item, step, CAST(target AS DECIMAL(38, 6)), CAST(target AS DECIMAL(38, 6)),
           CAST([] AS DECIMAL(38, 6)[])
    FROM steps
    WHERE step = 0
    UNION ALL
    SELECT item, step, next_balance, greatest(target, unordered),
           list_append(placed, greatest(target - unordered, 0))
    FROM (
        SELECT steps.*, placed,
               greatest(balance, 0) - demand
                   + coalesce(placed[greatest(steps.step - lead_months - 1, 0)], 0) AS next_balance,
               position - demand + greatest(-next_balance, 0) AS unordered
        FROM replayed JOIN steps ON steps.item = replayed.item AND steps.step = replayed.step + 1
    )
)
SELECT item, lead_months, CAST(max(step) AS INTEGER) AS months,
       CAST(coalesce(sum(demand) FILTER (step > 0), 0) AS DOUBLE) AS demand_qty,
       CAST(sum(greatest(-balance, 0)) AS DOUBLE) AS lost_qty,
       CAST(coalesce(sum(placed[-1]), 0) AS DOUBLE) AS ordered_qty,
       CAST(count(*) FILTER (balance < 0) AS INTEGER) AS short_months,
       avg(greatest(balance, 0)) FILTER (step > 0) AS mean_stock,
       1 - lost_qty / nullif(demand_qty, 0) AS fill_rate
FROM replayed JOIN steps USING (item, step)
GROUP BY item, lead_months
