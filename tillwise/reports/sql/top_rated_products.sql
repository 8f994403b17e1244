-- uses: valid_ratings
SELECT product_id, name, category, review_count,
       ((200 * stars + review_count) // (2 * review_count)) / 100 AS avg_rating
FROM (
    SELECT product_id, count(*) AS review_count, sum(rating) AS stars
    FROM valid_ratings
    GROUP BY product_id
)
JOIN products USING (product_id)
WHERE review_count >= 15
ORDER BY avg_rating DESC, review_count DESC, product_id
LIMIT 10
