-- uses: current_items
SELECT item, item_name, bin_loc, barcode
FROM current_items
WHERE is_active AND bin_loc IS DISTINCT FROM '' AND barcode IS DISTINCT FROM ''
