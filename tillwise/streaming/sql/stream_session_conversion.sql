SELECT session_date::DATE AS session_day, device, count(*) AS session_count,
       count(*) FILTER (converted) AS converted_sessions,
       converted_sessions / session_count AS conversion_rate
FROM (
    SELECT DISTINCT session_id, session_date, device,
           EXISTS (
               FROM shop_orders
               WHERE shop_orders.customer_id = visit.customer_id
                 AND order_date BETWEEN session_date AND session_date + INTERVAL 24 HOUR
           ) AS converted
    FROM web_sessions AS visit
    WHERE session_date IS NOT NULL
)
GROUP BY session_day, device
