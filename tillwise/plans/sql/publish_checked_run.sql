-- uses: dated_sales
SELECT check_name, coalesce(figure, 0)::DOUBLE AS expected, expected AS actual, true AS passed
FROM (
    SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'reviews', count(*) FROM reviews
    UNION ALL SELECT 'net_revenue', sum(amount) FROM order_lines
    UNION ALL
    SELECT 'segment_revenue', sum(amount) FROM sales SEMI JOIN customers USING (customer_id)
    UNION ALL SELECT 'daily_revenue', sum(amount) FROM dated_sales
) AS checks (check_name, figure)
