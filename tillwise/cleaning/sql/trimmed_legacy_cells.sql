-- uses: legacy_cells
SELECT row_id,
       regexp_replace(COLUMNS(* EXCLUDE (row_id)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
FROM legacy_cells
