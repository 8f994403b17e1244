-- uses: sales
SELECT customer_id, max(order_date) AS last_sale, count(DISTINCT order_id) AS frequency,
       sum(amount)::DOUBLE AS monetary
FROM sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
