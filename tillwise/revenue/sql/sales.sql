-- uses: order_lines
SELECT * FROM order_lines WHERE quantity > 0
