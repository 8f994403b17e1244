-- uses: dated_sales
SELECT month_start, sum(amount)::DOUBLE AS actual,
       (row_number() OVER (ORDER BY month_start) - 1)::INT AS month_index
FROM dated_sales
GROUP BY month_start
