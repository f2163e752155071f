-- uses: monthly_demand
WITH centred AS (
    SELECT *, median(CAST(qty AS DECIMAL(30, 8))) OVER (PARTITION BY item) AS middle
    FROM monthly_demand
    WHERE qty > 0
    QUALIFY count(*) OVER (PARTITION BY item) >= 6
), bounded AS (
    SELECT *, median(abs(qty - middle)) OVER (PARTITION BY item) AS spread,
           middle + 5 * greatest(spread, 1) AS highest
    FROM centred
)
SELECT item, month, CAST(qty AS DOUBLE) AS quantity, CAST(middle AS DOUBLE) AS median_qty,
       CAST(spread AS DOUBLE) AS deviation, CAST(highest AS DOUBLE) AS ceiling_qty,
       CAST(qty - highest AS DOUBLE) AS excess_qty
FROM bounded
WHERE qty > highest
