-- uses: period_lines
WITH baskets AS (
    SELECT invoice_no, item, count(*) OVER (PARTITION BY item) AS holding
    FROM (
        SELECT DISTINCT invoice_no, item
        FROM period_lines
        WHERE invoice_no IS NOT NULL AND isfinite(quantity) AND quantity > 0
    )
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS together,
       a.holding AS baskets_a, b.holding AS baskets_b,
       together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT invoice_no) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.item < b.item
GROUP BY a.item, b.item, a.holding, b.holding
HAVING together >= 5
