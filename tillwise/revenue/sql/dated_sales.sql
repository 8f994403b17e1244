-- uses: sales
SELECT * FROM sales WHERE order_date IS NOT NULL
