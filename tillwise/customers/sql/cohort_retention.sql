-- uses: dated_sales
WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated_sales SEMI JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS revenue
FROM dated_sales JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
