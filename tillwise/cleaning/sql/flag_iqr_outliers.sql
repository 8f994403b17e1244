-- uses: clean_products
SELECT product_id, name, category, subcategory, unit_price, cost, price_outlier FROM clean_products
