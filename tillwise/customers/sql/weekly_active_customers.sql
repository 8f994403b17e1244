-- uses: order_weeks
SELECT week_end, coalesce(active_customers, 0) AS active_customers
FROM (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM order_weeks
)
LEFT JOIN order_weeks USING (week_end)
