-- uses: report_cells
SELECT '16092024' AS run_stamp, *
FROM report_cells
WHERE section IN ('order', 'month', 'metric')
  AND (amount <> 0 OR (section = 'metric' AND label = 'reorder_qty'))
