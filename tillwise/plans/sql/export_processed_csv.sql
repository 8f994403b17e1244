-- uses: cleaning_stage, modeling_stage
SELECT output, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (FROM cleaning_stage UNION ALL SELECT output, row_count FROM modeling_stage) JOIN (
    SELECT 'category_revenue', sum(total_revenue) FROM category_revenue
    UNION ALL SELECT 'top_customers', sum(lifetime_spend) FROM top_customers
    UNION ALL SELECT 'category_return_rate', sum(return_line_items) FROM category_return_rate
    UNION ALL SELECT 'payment_mix_by_country', sum(order_count) FROM payment_mix_by_country
    UNION ALL SELECT 'clean_customers', sum(age) FROM customers
    UNION ALL SELECT 'clean_products', sum(unit_price) FROM products
    UNION ALL SELECT 'clean_orders', 0
    UNION ALL SELECT 'clean_order_items', sum(line_amount) FROM clean_order_items
    UNION ALL SELECT 'clean_reviews', sum(rating) FROM clean_reviews
    UNION ALL SELECT 'clean_web_sessions', sum(duration_minutes) FROM web_sessions
    UNION ALL SELECT 'clean_legacy_customers', 0
    UNION ALL SELECT 'supplier_only_skus', sum(stock_units) FROM supplier_only_skus
    UNION ALL SELECT 'category_month_pivot', sum(revenue) FROM category_month_pivot
    UNION ALL SELECT 'weekly_active_customers', sum(active_customers) FROM weekly_active_customers
    UNION ALL SELECT 'rfm_segments', sum(monetary) FROM rfm_segments
    UNION ALL SELECT 'stockout_risk', sum(recommended_reorder_point) FROM reorder_points
) AS totals (output, total) USING (output)
