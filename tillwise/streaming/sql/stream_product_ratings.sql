SELECT product_id, count(*) FILTER (rating IN (1, 2, 3, 4, 5)) AS review_count,
       count(*) - review_count AS rejected_count,
       avg(rating) FILTER (rating IN (1, 2, 3, 4, 5)) AS avg_rating,
       review_count >= 15 AS rankable
FROM reviews
WHERE product_id IS NOT NULL
GROUP BY product_id
