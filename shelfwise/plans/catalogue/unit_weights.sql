-- uses: current_items
SELECT item, bale_qty, regexp_matches(bale_qty, '[A-Za-z]') AS has_letters,
       CASE WHEN regexp_full_match(custom_list3.value, ' *-?[0-9]{1,15}(\.[0-9]+)? *')
            THEN CAST(custom_list3.value AS DOUBLE) END AS weight,
       CASE WHEN regexp_full_match(bale_qty, ' *-?[0-9]{1,15}(\.[0-9]+)? *')
                 AND TRY_CAST(bale_qty AS DOUBLE) <> 0
            THEN weight / CAST(bale_qty AS DOUBLE)
            ELSE weight END AS unit_weight
FROM current_items
