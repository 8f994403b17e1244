-- uses: posted_sales
SELECT category, order_count, round(revenue, 2)::DOUBLE AS total_revenue,
       sign(revenue) * ((abs(revenue * 20000)::HUGEINT + 100 * order_count) // (200 * order_count))
           / 100 AS avg_order_value
FROM (
    SELECT category, count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
    FROM posted_sales JOIN products USING (product_id) SEMI JOIN shop_orders USING (order_id)
    GROUP BY category
)
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
