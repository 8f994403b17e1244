-- uses: clean_legacy_customers
WITH matches AS (
    SELECT customer_id, row_id
    FROM customers account JOIN clean_legacy_customers person
      ON lower(regexp_replace(account.email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
         = nullif(lower(person.email), '')
)
SELECT 'shop' AS source, customer_id AS source_id, row_id AS legacy_row_id,
       coalesce(account.name, person.name) AS name, coalesce(account.email, person.email) AS email,
       coalesce(account.city, person.city) AS city,
       coalesce(account.signup_date, person.signup_date) AS signup_date, marketing_segment
FROM customers account
LEFT JOIN (SELECT customer_id, max(row_id) AS row_id FROM matches GROUP BY ALL) USING (customer_id)
LEFT JOIN clean_legacy_customers person USING (row_id)
UNION ALL
SELECT 'legacy', row_id, row_id, name, email, city, signup_date, marketing_segment
FROM clean_legacy_customers ANTI JOIN matches USING (row_id)
