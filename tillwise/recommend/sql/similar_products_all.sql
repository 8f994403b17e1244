-- uses: product_cosines
SELECT product_id, (row_number() OVER best_first)::INT AS neighbour_rank, other_product_id,
       similarity, shared_customers
FROM product_cosines
WHERE product_id <> other_product_id
WINDOW best_first AS (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, other_product_id)
QUALIFY neighbour_rank <= 10
