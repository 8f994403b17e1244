-- uses: category_revenue, top_customers, category_return_rate, payment_mix_by_country
-- uses: clean_legacy_customers, supplier_only_skus, cleaning_audit
SELECT 'category_revenue' AS output, count(*) AS row_count FROM category_revenue
UNION ALL SELECT 'top_customers', count(*) FROM top_customers
UNION ALL SELECT 'category_return_rate', count(*) FROM category_return_rate
UNION ALL SELECT 'payment_mix_by_country', count(*) FROM payment_mix_by_country
UNION ALL SELECT 'clean_customers', count(*) FROM customers
UNION ALL SELECT 'clean_products', count(*) FROM products
UNION ALL SELECT 'clean_orders', count(*) FROM shop_orders
UNION ALL SELECT 'clean_order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'clean_reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'clean_web_sessions', count(*) FROM web_sessions
UNION ALL SELECT 'clean_legacy_customers', count(*) FROM clean_legacy_customers
UNION ALL SELECT 'supplier_only_skus', count(*) FROM supplier_only_skus
UNION ALL SELECT 'category_month_pivot', count(DISTINCT category) FROM category_month_pivot
UNION ALL SELECT 'weekly_active_customers', count(*) FROM weekly_active_customers
UNION ALL SELECT 'cleaning_audit', count(*) FROM cleaning_audit
