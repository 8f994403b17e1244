-- uses: standardized_legacy, legacy_row_outcomes
SELECT row_id, name, email, signup_date, city, marketing_segment
FROM standardized_legacy JOIN legacy_row_outcomes USING (row_id)
WHERE outcome = 'kept'
