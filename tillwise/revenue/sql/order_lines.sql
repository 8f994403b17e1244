-- uses: distinct_lines
SELECT distinct_lines.*, customer_id, order_date, coalesce(exact_amount, 0) AS amount,
       date_trunc('month', order_date)::DATE AS month_start
FROM distinct_lines JOIN shop_orders USING (order_id)
