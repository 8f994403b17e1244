-- uses: sales
SELECT customer_id, product_id, sum(quantity)::BIGINT AS quantity
FROM sales
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
