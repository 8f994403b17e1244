SELECT category,
       count(*) AS total_line_items,
       count(*) FILTER (quantity < 0) AS return_line_items,
       ((20000 * return_line_items + total_line_items) // (2 * total_line_items)) / 10000
           AS return_rate
FROM order_items JOIN products USING (product_id)
GROUP BY category
ORDER BY return_rate DESC, category NULLS FIRST
