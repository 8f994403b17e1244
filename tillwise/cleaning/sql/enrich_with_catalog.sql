-- uses: clean_products
SELECT * EXCLUDE (price_outlier) FROM clean_products
