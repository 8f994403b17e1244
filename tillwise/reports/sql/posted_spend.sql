-- uses: posted_sales
SELECT customer_id, sum(amount) AS spend
FROM posted_sales JOIN shop_orders USING (order_id)
GROUP BY customer_id
