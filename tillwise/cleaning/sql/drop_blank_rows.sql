-- uses: legacy_cells
SELECT * FROM legacy_cells
WHERE coalesce(customer_name, email_addr, signup_dt, home_city, marketing_segment) IS NOT NULL
