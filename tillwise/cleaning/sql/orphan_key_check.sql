WITH foreign_keys (child_table, child_column) AS (
    VALUES ('shop_orders', 'customer_id'), ('order_items', 'order_id'),
           ('order_items', 'product_id'), ('reviews', 'product_id'),
           ('reviews', 'customer_id'), ('web_sessions', 'customer_id')
), children (child_table, child_column, id, counted) AS (
    SELECT 'shop_orders', 'customer_id', customer_id, 1 FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id, 1 FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id, 1 FROM order_items
    UNION ALL SELECT 'reviews', 'product_id', product_id, 1 FROM reviews
    UNION ALL SELECT 'reviews', 'customer_id', customer_id, 1 FROM reviews
    UNION ALL SELECT 'web_sessions', 'customer_id', customer_id, 1 FROM web_sessions
), parents (child_column, id, found) AS (
    SELECT 'customer_id', customer_id, 1 FROM customers
    UNION ALL SELECT 'product_id', product_id, 1 FROM products
    UNION ALL SELECT 'order_id', order_id, 1 FROM shop_orders
)
SELECT child_table, child_column, count(counted) AS row_count,
       count(counted) - count(id) AS null_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS orphan_keys
FROM foreign_keys
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (child_column, id)
GROUP BY ALL
