-- uses: owned_products
WITH unit AS (
    SELECT *, quantity / sqrt(sum(quantity ** 2) OVER (PARTITION BY product_id)) AS weight
    FROM owned_products
)
SELECT a.product_id, b.product_id AS other_product_id, sum(a.weight * b.weight) AS similarity,
       count(*) AS shared_customers
FROM unit a JOIN unit b USING (customer_id)
GROUP BY ALL
