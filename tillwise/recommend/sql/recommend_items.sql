-- uses: interaction_matrix, item_cosine_similarity
WITH scores AS (
    SELECT customer_id, other_product_id AS product_id,
           coalesce(sum(similarity * quantity), 0) AS score
    FROM (
        SELECT *, unnest((SELECT list(product_id) FROM top_products_by_lines)) AS other_product_id
        FROM interaction_matrix
    )
    LEFT JOIN item_cosine_similarity USING (product_id, other_product_id)
    GROUP BY customer_id, other_product_id
)
SELECT customer_id, (row_number() OVER best_first)::INT AS pick, product_id, score
FROM scores ANTI JOIN interaction_matrix USING (customer_id, product_id)
WINDOW best_first AS (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id)
QUALIFY pick <= 3
