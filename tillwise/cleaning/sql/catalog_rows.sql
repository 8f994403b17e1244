SELECT row_id, sku AS product_id, item_name AS catalog_name, dept AS category,
       CASE WHEN NOT isnan(list_price_usd) THEN list_price_usd END AS catalog_price,
       supplier_cost AS catalog_cost, in_stock_units AS stock_units
FROM supplier_catalog
