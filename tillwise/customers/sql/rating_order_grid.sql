-- uses: sales, valid_ratings
SELECT mean_rating, order_count, count(*) AS customer_count
FROM (
    SELECT customer_id, ((20 * sum(rating) + count(*)) // (2 * count(*))) / 10 AS mean_rating
    FROM valid_ratings
    GROUP BY customer_id
)
JOIN (SELECT customer_id, count(DISTINCT order_id) AS order_count FROM sales GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL
