-- uses: page_items
WITH readings AS (
    SELECT * FROM page_items
    WHERE uid IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid, fetched_at ORDER BY page_id DESC, position DESC
    ) = 1
), marked AS (
    SELECT *, count(*) FILTER (stock > 0) OVER in_time AS stocked_so_far,
           lead(fetched_at) OVER in_time AS next_at
    FROM readings
    WINDOW in_time AS (PARTITION BY uid ORDER BY fetched_at)
)
SELECT uid, min(fetched_at) AS out_at, arg_max_null(next_at, fetched_at) AS back_at,
       arg_min_null(item, fetched_at) AS item, count(*) AS readings, min(stock) AS lowest_stock
FROM marked
WHERE stock <= 0
GROUP BY uid, stocked_so_far
