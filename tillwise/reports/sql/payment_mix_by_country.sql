SELECT country, payment_method, order_count,
       ((20000 * order_count + all_orders) // (2 * all_orders)) / 10000 AS share_of_country_orders
FROM (
    SELECT country, payment_method, count(*) AS order_count,
           sum(count(*)) OVER (PARTITION BY country) AS all_orders
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE country IS NOT NULL
    GROUP BY country, payment_method
)
ORDER BY country, share_of_country_orders DESC, payment_method NULLS FIRST
