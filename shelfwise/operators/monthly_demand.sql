-- Net sales per item and month of the planning period.
-- uses: period_lines
SELECT item, month, sum(qty) AS qty, count(*) AS line_count
FROM period_lines
GROUP BY item, month
