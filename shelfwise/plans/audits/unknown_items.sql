-- uses: invoice_lines, transaction_lines, quoted_lines
WITH uses(source, item) AS (
    SELECT 'sales', item FROM invoice_lines
    UNION ALL SELECT 'orders', item FROM transaction_lines
    UNION ALL SELECT 'quotes', item FROM quoted_lines
    UNION ALL SELECT 'rejects', item FROM reject_list
), strays AS (
    SELECT source, item, count(*) AS uses
    FROM uses ANTI JOIN item_records USING (item)
    WHERE item IS NOT NULL
    GROUP BY source, item
)
SELECT source, strays.item, uses, count(DISTINCT known.item) AS candidates,
       min(known.item) AS suggestion
FROM strays
LEFT JOIN item_records known
    ON upper(replace(trim(known.item, ' '), 'ß', 'ss'))
     = upper(replace(trim(strays.item, ' '), 'ß', 'ss'))
GROUP BY source, strays.item, uses
