-- uses: owned_products, similar_products_all
WITH scores AS (
    SELECT customer_id, other_product_id AS product_id, sum(similarity * quantity) AS score
    FROM owned_products JOIN similar_products_all USING (product_id)
    GROUP BY customer_id, other_product_id
)
SELECT customer_id, (row_number() OVER best_first)::INT AS pick, product_id, score
FROM scores ANTI JOIN owned_products USING (customer_id, product_id)
WINDOW best_first AS (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)
QUALIFY pick <= 3
