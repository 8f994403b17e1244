-- uses: sales
SELECT order_item_id, order_id, product_id, customer_id, order_date, quantity,
       exact_amount::DOUBLE AS line_amount
FROM sales
