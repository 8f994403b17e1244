SELECT customer_id, email, min(customer_id) OVER holders AS first_customer_id,
       count(*) OVER holders AS account_count
FROM (
    SELECT customer_id,
           lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS email
    FROM customers
)
WHERE email <> ''
WINDOW holders AS (PARTITION BY email)
QUALIFY account_count > 1
