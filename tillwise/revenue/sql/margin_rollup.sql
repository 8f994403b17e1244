-- uses: order_lines
SELECT (3 - grouping(order_year) - grouping(country) - grouping(category))::INT AS depth,
       order_year, country, category, count(DISTINCT order_id) AS order_count,
       sum(amount)::DOUBLE AS net_revenue, coalesce(sum(goods), 0)::DOUBLE AS net_cost,
       (net_revenue - net_cost) / nullif(net_revenue, 0) AS margin
FROM (
    SELECT order_id, amount, quantity::DECIMAL(20, 0) * cost AS goods,
           year(order_date)::INT AS order_year,
           coalesce(country, 'Unknown') AS country, coalesce(category, 'Unknown') AS category
    FROM order_lines JOIN products USING (product_id) LEFT JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL
)
GROUP BY ROLLUP (order_year, country, category)
HAVING count(*) > 0
