-- uses: full_refresh, gross_vs_net
SELECT stage, output, row_count,
       CASE WHEN totals.output IS NOT NULL THEN coalesce(total, 0)::DOUBLE END AS control_total
FROM full_refresh LEFT JOIN (
    SELECT 'category_revenue', sum(total_revenue) FROM category_revenue
    UNION ALL SELECT 'clean_order_items', sum(line_amount) FROM clean_order_items
    UNION ALL SELECT 'clean_reviews', sum(rating) FROM clean_reviews
    UNION ALL SELECT 'weekly_active_customers', sum(active_customers) FROM weekly_active_customers
    UNION ALL SELECT 'rfm_segments', sum(rfm_score) FROM rfm_segments
    UNION ALL SELECT 'session_conversion', sum(buyer_sessions) FROM session_conversion
    UNION ALL SELECT 'gross_vs_net', sum(net) FROM gross_vs_net
) AS totals (output, total) USING (output)
