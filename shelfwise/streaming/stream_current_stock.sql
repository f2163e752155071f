-- uses: page_items
SELECT uid, item, is_active, stock, committed, on_order, available, fetched_at,
       coalesce(committed > stock, false) AS oversold,
       count(DISTINCT fetched_at) OVER (PARTITION BY uid) AS readings
FROM page_items
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY fetched_at DESC, page_id DESC, position DESC
) = 1
