-- uses: rfm_segments
SELECT segment, count(*) AS customer_count, sum(monetary) AS revenue, avg(age) AS mean_age
FROM rfm_segments JOIN customers USING (customer_id)
GROUP BY segment
ORDER BY revenue DESC, segment
