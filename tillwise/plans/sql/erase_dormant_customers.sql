-- uses: clean_reviews, top_customers, clean_legacy_customers
WITH activity AS (
    SELECT customer_id, signup_date::TIMESTAMP AS moment FROM customers
    UNION ALL SELECT customer_id, order_date FROM shop_orders
    UNION ALL SELECT customer_id, review_date FROM clean_reviews
    UNION ALL SELECT customer_id, session_date FROM web_sessions
), people AS (
    SELECT customer_id, name, email,
           nullif(lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
               AS address,
           bool_and(coalesce(moment < TIMESTAMP '2023-01-01', false)) AS is_dormant
    FROM customers JOIN activity USING (customer_id)
    GROUP BY ALL
), dormant AS (
    FROM people WHERE is_dormant
)
SELECT 'clean_customers' AS output, customer_id AS row_key, 'blanked' AS action
FROM dormant
WHERE name IS NOT NULL OR email IS NOT NULL
UNION ALL
SELECT 'top_customers', customer_id, 'blanked'
FROM top_customers SEMI JOIN dormant USING (customer_id)
WHERE name IS NOT NULL
UNION ALL
SELECT 'clean_reviews', review_id, 'blanked'
FROM clean_reviews SEMI JOIN dormant USING (customer_id)
WHERE review_text IS NOT NULL
UNION ALL
SELECT 'clean_legacy_customers', row_id, 'deleted'
FROM clean_legacy_customers
WHERE lower(email) IN (SELECT address FROM people GROUP BY address HAVING bool_and(is_dormant))
