-- uses: owned_products, top_products_by_lines
SELECT * FROM owned_products SEMI JOIN top_products_by_lines USING (product_id)
