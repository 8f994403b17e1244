-- uses: category_revenue, top_customers, monthly_revenue_trend, category_return_rate
-- uses: active_every_quarter, top_rated_products, buyer_session_stats, product_revenue_rank
-- uses: payment_mix_by_country, city_revenue_per_customer
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'category_revenue', count(*), sum(total_revenue) FROM category_revenue
    UNION ALL
    SELECT 'top_customers', count(*), sum(lifetime_spend) FROM top_customers
    UNION ALL
    SELECT 'monthly_revenue_trend', count(*), sum(revenue) FROM monthly_revenue_trend
    UNION ALL
    SELECT 'category_return_rate', count(*), sum(return_line_items) FROM category_return_rate
    UNION ALL
    SELECT 'active_every_quarter', count(*), sum(quarters_active) FROM active_every_quarter
    UNION ALL
    SELECT 'top_rated_products', count(*), sum(review_count) FROM top_rated_products
    UNION ALL
    SELECT 'buyer_session_stats', count(*), sum(session_count) FROM buyer_session_stats
    UNION ALL
    SELECT 'product_revenue_rank', count(*), sum(revenue) FROM product_revenue_rank
    UNION ALL
    SELECT 'payment_mix_by_country', count(*), sum(order_count) FROM payment_mix_by_country
    UNION ALL
    SELECT 'city_revenue_per_customer', count(*), sum(total_revenue) FROM city_revenue_per_customer
) AS reports (report, row_count, total)
