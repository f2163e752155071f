-- uses: reorder_metrics
SELECT * FROM reorder_metrics
