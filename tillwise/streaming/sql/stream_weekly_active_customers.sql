-- uses: order_weeks
SELECT * FROM order_weeks
