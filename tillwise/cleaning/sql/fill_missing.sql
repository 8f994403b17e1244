-- uses: clean_customers
SELECT * EXCLUDE (age_missing) FROM clean_customers
