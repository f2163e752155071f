-- uses: current_items
SELECT item, item_name, nullif(stock, 'NaN') AS stock
FROM current_items ANTI JOIN reject_list USING (item)
WHERE is_active
