-- The detail rows of the quote reports, each with its band's item, its label and its arrival.
SELECT source_file, row_no, item, c1 AS supplier, c6 AS promised, c10 AS ship_via,
       CAST(regexp_extract(c4, '-?[0-9]+') AS BIGINT) AS quantity,
       c7 || chr(10) || ' Ordr Dt:' || c9 || chr(10) || ' ETA:' || c6
          || chr(10) || ' ETD:' || c8 || chr(10) || ' Cont. Size' || c10 AS label,
       CASE WHEN regexp_full_match(c6, '\d\d/\d\d/\d\d(\d\d)?') AND c6[7:] <> '0000'
            THEN CAST(try_strptime(regexp_replace(c6, '/(\d\d)$', '/20\1'), '%d/%m/%Y') AS DATE)
       END AS arrival
FROM (
    SELECT *,
           last_value(CASE WHEN c4 IS NULL THEN c1 ELSE c0 END IGNORE NULLS)
               OVER (PARTITION BY source_file ORDER BY row_no) AS item
    FROM quote_report
    WHERE row_no > 11
)
WHERE c5 IS NOT NULL AND regexp_full_match(c4, ' *-?[0-9]{1,15}(\.[0-9]+)? *')
