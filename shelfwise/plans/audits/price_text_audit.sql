-- uses: current_items
SELECT item, price_text, wholesale AS listed_price,
       TRY_CAST(replace(regexp_extract(price_text, '[0-9]+(,[0-9]{3})*([.][0-9]+)?|[.][0-9]+'),
           ',', '')
                AS DOUBLE) AS plain_price,
       CASE WHEN plain_price IS NULL THEN 'no_number'
            WHEN listed_price IS NULL THEN 'unread'
            ELSE 'misread' END AS verdict
FROM current_items
WHERE is_active AND price_text IS NOT NULL AND (listed_price = plain_price) IS NOT TRUE
