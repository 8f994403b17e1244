-- uses: rfm_segments, clean_customers
SELECT segment, gender, count(*) AS customer_count, sum(monetary) AS revenue, avg(age) AS mean_age
FROM rfm_segments JOIN clean_customers USING (customer_id)
GROUP BY segment, gender
