-- uses: dated_sales
SELECT product_id, order_date::DATE AS day, sum(quantity) AS units FROM dated_sales GROUP BY ALL
