-- uses: sales
WITH credited AS (
    SELECT order_id, session_id, device,
           (epoch_us(order_date) - epoch_us(session_date)) // 1000000 AS seconds_before
    FROM shop_orders JOIN web_sessions USING (customer_id)
    WHERE session_date BETWEEN order_date - INTERVAL 168 HOUR AND order_date
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY session_date DESC, session_id DESC
    ) = 1
)
SELECT order_id, session_id, device, seconds_before, coalesce(gross, 0)::DOUBLE AS order_gross
FROM shop_orders
LEFT JOIN credited USING (order_id)
LEFT JOIN (SELECT order_id, sum(amount) AS gross FROM sales GROUP BY ALL) USING (order_id)
