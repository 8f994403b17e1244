-- uses: standardized_legacy
SELECT row_id, name AS customer_name, email AS email_addr, city AS home_city, marketing_segment
FROM standardized_legacy
