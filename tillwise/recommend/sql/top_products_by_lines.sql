-- uses: sales
SELECT product_id, count(*) AS line_count,
       (row_number() OVER (ORDER BY count(*) DESC, product_id))::INT AS popularity_rank
FROM sales
WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY popularity_rank
LIMIT 80
