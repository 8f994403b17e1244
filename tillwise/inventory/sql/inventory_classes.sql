-- uses: dated_sales
WITH weekly AS (
    SELECT product_id, date_trunc('week', order_date) AS week, sum(quantity) AS units,
           sum(amount) AS earned
    FROM dated_sales SEMI JOIN products USING (product_id)
    GROUP BY ALL
), weeks AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM weekly
), figures AS (
    SELECT products.product_id, coalesce(sum(earned), 0) AS exact,
           stddev_pop(coalesce(units, 0)) / nullif(avg(coalesce(units, 0)), 0) AS variation
    FROM products LEFT JOIN weeks ON true
    LEFT JOIN weekly ON weekly.product_id = products.product_id AND weekly.week = weeks.week
    GROUP BY 1
)
SELECT product_id, exact::DOUBLE AS revenue,
       CASE WHEN sum(exact) OVER () > 0 THEN
           (sum(exact) OVER (ORDER BY exact DESC, product_id) - exact) / sum(exact) OVER ()
       END::DOUBLE AS share_before,
       CASE WHEN round(share_before, 9) < 0.8 THEN 'A' WHEN round(share_before, 9) < 0.95 THEN 'B'
            ELSE 'C' END AS value_class,
       variation,
       CASE WHEN round(variation, 9) < 0.5 THEN 'X' WHEN round(variation, 9) < 1 THEN 'Y'
            ELSE 'Z' END AS demand_class
FROM figures
