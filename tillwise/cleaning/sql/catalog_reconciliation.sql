SELECT count(product_id) AS product_keys, count(sku) AS catalog_keys,
       count(*) FILTER (product_id = sku) AS in_both,
       count(*) FILTER (sku IS NULL) AS product_only,
       count(*) FILTER (product_id IS NULL) AS catalog_only
FROM products
FULL JOIN (SELECT DISTINCT sku FROM supplier_catalog WHERE sku IS NOT NULL) ON product_id = sku
