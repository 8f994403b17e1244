SELECT customer_id, count(DISTINCT quarter(order_date)) AS quarters_active
FROM shop_orders
WHERE customer_id IS NOT NULL AND year(order_date) = 2024 AND quarter(order_date) > 1
GROUP BY customer_id
HAVING quarters_active = 3
ORDER BY customer_id
