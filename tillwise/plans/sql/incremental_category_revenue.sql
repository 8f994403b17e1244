-- uses: order_lines
SELECT month_start, category, count(DISTINCT order_id) AS order_count,
       sum(if(quantity > 0, amount, 0))::DOUBLE AS gross, sum(amount)::DOUBLE AS net
FROM order_lines JOIN products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
