-- uses: trimmed_legacy_cells
SELECT row_id,
       CASE WHEN customer_name = '' THEN '' ELSE array_to_string(
           [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(customer_name, '\pL+|\PL+')],
           ''
       ) END AS name,
       nullif(email_addr, 'nan') AS email,
       CASE
           WHEN contains(signup_dt, '0000') THEN NULL
           WHEN regexp_full_match(signup_dt, '\d{4}-\d\d?-\d\d?')
               THEN try_strptime(signup_dt, '%Y-%m-%d')
           WHEN regexp_full_match(signup_dt, '\d\d?-[A-Za-z]{3}-\d{4}')
               THEN try_strptime(signup_dt, '%d-%b-%Y')
           WHEN regexp_full_match(signup_dt, '[A-Za-z]+ \d\d?, \d{4}')
               THEN try_strptime(signup_dt, '%B %d, %Y')
           WHEN regexp_full_match(signup_dt, '\d\d?/\d\d?/\d{4}')
               THEN try_strptime(signup_dt, '%m/%d/%Y')
       END::DATE AS signup_date,
       nullif(home_city, 'nan') AS city,
       nullif(cells.marketing_segment, 'nan') AS marketing_segment,
       signup_dt IS NOT NULL AND signup_date IS NULL AS date_unreadable,
       CASE
           WHEN coalesce(customer_name, email_addr, signup_dt, home_city, cells.marketing_segment)
               IS NULL THEN 'blank'
           WHEN lower(customer_name) IN ('test account', 'test', 'n/a', '')
               OR lower(email_addr) IN ('test@test.com', 'test@test.example') THEN 'junk'
       END AS dropped_as
FROM trimmed_legacy_cells AS cells
