-- uses: order_session_attribution
SELECT session_id IS NOT NULL AS visited, device, count(*) AS order_count,
       sum(order_gross) AS revenue, avg(order_gross) AS avg_order_value,
       avg(seconds_before) AS avg_seconds_before
FROM order_session_attribution
GROUP BY ALL
