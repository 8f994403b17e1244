-- uses: distinct_lines
SELECT order_id, product_id, sum(greatest(quantity, 0))::BIGINT AS units_sold,
       -sum(least(quantity, 0))::BIGINT AS units_returned,
       coalesce(-sum(exact_amount) FILTER (quantity < 0), 0)::DOUBLE AS refunded
FROM distinct_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING sum(quantity) < 0
