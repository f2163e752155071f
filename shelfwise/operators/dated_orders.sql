-- Purchase orders with their typed dates read and their captions formed.
SELECT *,
       CASE WHEN regexp_matches(promised_date, '^\d{4}-\d\d-\d\d') AND promised_date >= '0001'
            THEN TRY_CAST(promised_date[:10] AS DATE) END AS arrival,
       CASE WHEN regexp_full_match(comment, '\d\d/\d\d/\d\d(\d\d)?') AND comment[7:] <> '0000'
            THEN try_strptime(regexp_replace(comment, '/(\d\d)$', '/20\1'), '%d/%m/%Y')::DATE
       END AS ordered_on,
       CASE WHEN regexp_full_match(memo, '\d\d/\d\d/\d\d(\d\d)?') AND memo[7:] <> '0000'
            THEN try_strptime(regexp_replace(memo, '/(\d\d)$', '/20\1'), '%d/%m/%Y')::DATE
       END AS departure,
       CASE WHEN arrival >= ordered_on THEN arrival - ordered_on END AS lead_days,
       coalesce(nullif(upper(trim(ship_via, ' ')), ''), 'UNKNOWN') AS container,
       EXISTS (SELECT 1 FROM selected_orders s WHERE s.po_number = o.po_number) AS is_selected,
       concat_ws(chr(10), po_number,
                 ' Ordr Dt:' || coalesce(comment, 'None'),
                 ' ETA:' || coalesce(promised_date, 'None'),
                 ' ETD:' || coalesce(memo, 'None'),
                 ' Cont. Size:' || coalesce(ship_via, 'None')) AS caption
FROM purchase_orders o
