-- uses: gapless_demand
WITH fitted AS (
    SELECT item, CAST(count(*) AS INTEGER) AS months,
           regr_slope(qty, age) AS slope, regr_intercept(qty, age) AS intercept,
           CASE WHEN min(qty) < max(qty) THEN regr_r2(qty, age) END AS r_squared,
           greatest(intercept + slope * months, 0) + greatest(intercept + slope * (months + 1), 0)
               + greatest(intercept + slope * (months + 2), 0) AS next_quarter_qty
    FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY month) - 1 AS age
        FROM gapless_demand)
    GROUP BY item
    HAVING count(*) >= 6
)
SELECT item, months, if(abs(slope) < 1e-9, 0, slope) AS slope,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
       if(r_squared < 1e-9, 0, r_squared) AS r_squared,
       if(next_quarter_qty < 1e-9, 0, next_quarter_qty) AS next_quarter_qty
FROM fitted
