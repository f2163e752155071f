-- uses: period_lines
WITH buyers AS (
    SELECT item, customer_no, sum(qty) AS bought,
           sum(sum(qty)) OVER (PARTITION BY item) AS total,
           count(customer_no) OVER (PARTITION BY item) AS customers
    FROM period_lines
    WHERE qty > 0
    GROUP BY item, customer_no
)
SELECT item, CAST(total AS DOUBLE) AS sold_qty, customers, customer_no, bought / total AS share
FROM buyers
WHERE customer_no IS NOT NULL AND 2 * bought >= total
QUALIFY customer_no = min(customer_no) OVER (PARTITION BY item)
