-- uses: posted_sales
SELECT strftime(month, '%Y-%m') AS year_month,
       round(gross, 2)::DOUBLE AS revenue,
       round(lag(gross) OVER history, 2)::DOUBLE AS prev_month_revenue,
       round(gross - lag(gross) OVER history, 2)::DOUBLE AS mom_change,
       round(sum(gross) OVER history, 2)::DOUBLE AS running_total
FROM (
    SELECT date_trunc('month', order_date) AS month, sum(amount) AS gross
    FROM posted_sales JOIN shop_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW history AS (ORDER BY month)
ORDER BY month DESC
LIMIT 24
