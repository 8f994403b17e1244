-- uses: dated_sales
SELECT sale_date, gross::DOUBLE AS revenue,
       CASE WHEN row_number() OVER (ORDER BY sale_date) >= 30
            THEN avg(gross) OVER (ORDER BY sale_date ROWS 29 PRECEDING) END AS rolling_mean
FROM (SELECT order_date::DATE AS sale_date, sum(amount) AS gross FROM dated_sales GROUP BY ALL)
