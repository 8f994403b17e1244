-- uses: posted_spend
SELECT customer_id, name, city, signup_date, round(spend, 2)::DOUBLE AS lifetime_spend
FROM posted_spend JOIN customers USING (customer_id)
ORDER BY lifetime_spend DESC NULLS LAST, customer_id
LIMIT 20
