-- The export's cells, with the words for a missing value as nulls.
SELECT row_id,
       CASE WHEN COLUMNS(* EXCLUDE (row_id))
                 NOT IN ('', 'n/a', 'N/A', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan')
            THEN COLUMNS(* EXCLUDE (row_id)) END
FROM legacy_customers
