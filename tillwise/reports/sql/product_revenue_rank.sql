-- uses: posted_sales
SELECT category, product_id, name, round(gross, 2)::DOUBLE AS revenue,
       rank() OVER (PARTITION BY category ORDER BY gross DESC NULLS LAST) AS revenue_rank,
       row_number() OVER (ORDER BY category NULLS FIRST, gross DESC NULLS LAST, product_id) <= 60
           AS in_report
FROM (SELECT product_id, sum(amount) AS gross FROM posted_sales GROUP BY ALL)
JOIN products USING (product_id)
ORDER BY category NULLS FIRST, revenue_rank, product_id
