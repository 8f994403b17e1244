-- uses: legacy_cells, standardized_legacy
SELECT row_id, signup_dt, signup_date FROM legacy_cells JOIN standardized_legacy USING (row_id)
