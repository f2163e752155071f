-- uses: gapless_demand
WITH RECURSIVE fits(item, month, months, alpha, level, squares) AS (
    SELECT item, min(month), 1, unnest(range(1, 10)) / 10, CAST(arg_min(qty, month) AS DOUBLE),
           CAST(0 AS DOUBLE)
    FROM gapless_demand
    WHERE qty > 0
    GROUP BY item
    UNION ALL
    SELECT fits.item, next.month, months + 1, alpha, level + alpha * (greatest(qty, 0) - level),
           squares + (greatest(qty, 0) - level) ** 2
    FROM fits
    JOIN gapless_demand next ON next.item = fits.item AND next.month = fits.month + INTERVAL 1 MONTH
), best AS (
    SELECT * FROM fits
    WHERE month = (SELECT max(month) FROM gapless_demand)
    QUALIFY squares <= 1.000000001 * min(squares) OVER (PARTITION BY item)
)
SELECT item, months, alpha, level, 3 * level AS forecast_qty
FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY item)
