-- uses: order_lines, valid_ratings, current_listings
WITH trade AS (
    SELECT product_id, sum(quantity) FILTER (quantity > 0) AS sold, sum(quantity) AS kept,
           count(DISTINCT customer_id) FILTER (quantity > 0) AS buyers, sum(amount) AS revenue,
           count(*) FILTER (quantity < 0) / count(*) AS return_rate
    FROM order_lines
    GROUP BY product_id
), ratings AS (
    SELECT product_id, count(*) AS given, avg(rating) AS avg_rating FROM valid_ratings GROUP BY ALL
)
SELECT product_id, products.category, coalesce(sold, 0)::BIGINT AS units_sold,
       coalesce(buyers, 0) AS buyer_count, coalesce(revenue, 0)::DOUBLE AS net_revenue,
       (revenue - kept::DECIMAL(20, 0) * cost)::DOUBLE / nullif(revenue, 0) AS margin,
       return_rate, coalesce(given, 0) AS review_count, avg_rating, stock_units
FROM products
LEFT JOIN trade USING (product_id)
LEFT JOIN ratings USING (product_id)
LEFT JOIN current_listings USING (product_id)
