-- uses: legacy_cells, standardized_legacy
SELECT * FROM legacy_cells
WHERE row_id NOT IN (SELECT row_id FROM standardized_legacy WHERE dropped_as = 'junk')
