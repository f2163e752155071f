-- uses: flat_items, page_items
WITH loaded AS (
    SELECT uid, struct_pack(item, item_name, is_active, stock, price_text) AS before
    FROM flat_items
    QUALIFY record_no = max(record_no) OVER (PARTITION BY uid)
), fetched AS (
    SELECT uid, struct_pack(item, item_name, is_active, stock, price_text) AS after, fetched_at
    FROM page_items
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY fetched_at DESC, page_id DESC, position DESC
    ) = 1
)
SELECT uid, unnest(coalesce(after, before)), fetched_at,
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN coalesce(after, before) IS DISTINCT FROM before THEN 'updated'
            ELSE 'unchanged' END AS change
FROM loaded FULL JOIN fetched USING (uid)
