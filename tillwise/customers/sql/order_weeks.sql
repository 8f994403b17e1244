SELECT date_trunc('week', order_date)::DATE + 6 AS week_end, count(*) AS order_count,
       count(DISTINCT customer_id) AS active_customers
FROM shop_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
