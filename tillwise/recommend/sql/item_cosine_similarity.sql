-- uses: product_cosines, top_products_by_lines
SELECT product_id, other_product_id, similarity
FROM product_cosines
WHERE product_id IN (SELECT product_id FROM top_products_by_lines)
  AND other_product_id IN (SELECT product_id FROM top_products_by_lines)
