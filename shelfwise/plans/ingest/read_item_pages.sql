-- uses: page_items
SELECT * EXCLUDE (wholesale) FROM page_items
