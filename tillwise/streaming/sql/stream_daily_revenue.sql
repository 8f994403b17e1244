-- uses: order_lines
SELECT order_date::DATE AS order_day, count(*) AS line_count,
       count(*) FILTER (quantity < 0) AS return_lines,
       sum(if(quantity > 0, amount, 0))::DOUBLE AS gross, sum(amount)::DOUBLE AS net
FROM order_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
