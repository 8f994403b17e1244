-- uses: sales
SELECT country, device, count(*) AS session_count,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM sales)) AS buyer_sessions,
       buyer_sessions / session_count AS conversion_rate
FROM web_sessions JOIN customers USING (customer_id)
WHERE country IS NOT NULL AND device IS NOT NULL
GROUP BY country, device
