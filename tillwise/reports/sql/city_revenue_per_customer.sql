-- uses: posted_spend
SELECT city, n_customers, round(revenue, 2)::DOUBLE AS total_revenue,
       sign(revenue) * ((abs(revenue * 20000)::HUGEINT + 100 * n_customers) // (200 * n_customers))
           / 100 AS revenue_per_customer
FROM (
    SELECT city, count(*) AS n_customers, count(buyer.customer_id) AS buyers, sum(spend) AS revenue
    FROM customers LEFT JOIN posted_spend AS buyer USING (customer_id)
    GROUP BY city
)
WHERE regexp_matches(city, '[^ ]') AND n_customers >= 20 AND buyers > 0
ORDER BY revenue_per_customer DESC NULLS LAST, city
