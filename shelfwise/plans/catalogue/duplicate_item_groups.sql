-- uses: flat_items
WITH RECURSIVE identities(item, kind, value) AS (
    SELECT item, 'uid', uid FROM flat_items
    UNION SELECT item, 'number', upper(replace(item, 'ß', 'ss')) FROM flat_items
    UNION SELECT item, 'barcode', barcode FROM flat_items
          WHERE regexp_full_match(barcode, '[0-9]{8,14}') AND trim(barcode, '0') <> ''
), reach(item, other) AS (
    SELECT item, item FROM identities
    UNION
    SELECT reach.item, there.item
    FROM reach
    JOIN identities here ON here.item = reach.other
    JOIN identities there ON there.kind = here.kind AND there.value = here.value
), grouped AS (
    SELECT item, min(other) AS group_item, count(*) AS group_size
    FROM reach GROUP BY item HAVING count(*) > 1
), stocks AS (
    SELECT group_item, CAST(sum(CAST(known_stock AS DECIMAL(28, 6))) AS DOUBLE) AS group_stock
    FROM (SELECT * FROM flat_items QUALIFY record_no = max(record_no) OVER (PARTITION BY uid))
    JOIN grouped USING (item)
    GROUP BY group_item
)
SELECT item, group_item, group_size, group_stock FROM grouped JOIN stocks USING (group_item)
