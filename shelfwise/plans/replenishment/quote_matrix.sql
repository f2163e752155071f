-- uses: quoted_lines
SELECT item, label, CAST(dense_rank() OVER (ORDER BY label) AS INTEGER) AS column_no,
       avg(quantity) AS mean_qty, CAST(sum(quantity) AS BIGINT) AS sum_qty, count(*) AS line_count
FROM quoted_lines
WHERE item IS NOT NULL AND label IS NOT NULL
GROUP BY item, label
