-- uses: clean_products
SELECT category, count(*) AS product_count, count(*) FILTER (price_outlier) AS outlier_count,
       avg(unit_price) AS raw_avg_price,
       avg(unit_price) FILTER (NOT price_outlier) AS avg_price,
       avg(catalog_price - unit_price) FILTER (NOT price_outlier) AS avg_catalog_gap
FROM clean_products
GROUP BY category
