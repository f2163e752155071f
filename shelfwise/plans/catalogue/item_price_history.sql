-- uses: page_items
WITH prices AS (
    SELECT * FROM page_items
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid, fetched_at ORDER BY page_id DESC, position DESC
    ) = 1
), changes AS (
    SELECT * FROM prices
    WINDOW in_time AS (PARTITION BY uid ORDER BY fetched_at)
    QUALIFY row_number() OVER in_time = 1 OR wholesale IS DISTINCT FROM lag(wholesale) OVER in_time
)
SELECT uid, CAST(row_number() OVER in_time AS INTEGER) AS version, item,
       wholesale AS wholesale_price, lag(wholesale) OVER in_time AS previous_price,
       fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY uid ORDER BY fetched_at)
