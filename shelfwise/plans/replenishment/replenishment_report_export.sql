-- uses: report_cells
SELECT column_no, section, caption,
       (SELECT count(*) FROM reorder_metrics) AS row_count,
       count(*) FILTER (amount <> 0) AS nonzero_cells,
       coalesce(sum(amount), 0) AS total
FROM report_columns LEFT JOIN report_cells USING (column_no, section)
GROUP BY column_no, section, caption
