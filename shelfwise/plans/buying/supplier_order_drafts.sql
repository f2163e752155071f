-- uses: net_reorder_proposal, transaction_lines, unit_weights
WITH latest AS (
    SELECT item, supplier, po_number AS last_po_number
    FROM transaction_lines
    WHERE supplier IS NOT NULL AND isfinite(quantity) AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY ordered_on DESC NULLS LAST, uid) = 1
)
SELECT item, supplier,
       CAST(row_number() OVER (PARTITION BY supplier ORDER BY item) AS INTEGER) AS line_no,
       last_po_number, buy_qty, buy_qty * unit_weight AS line_weight,
       count(*) OVER (PARTITION BY supplier) AS draft_lines,
       coalesce(sum(buy_qty * unit_weight) OVER (PARTITION BY supplier), 0) AS draft_weight
FROM net_reorder_proposal
JOIN unit_weights USING (item)
LEFT JOIN latest USING (item)
ANTI JOIN reject_list USING (item)
