-- uses: dated_sales
WITH daily AS (
    SELECT category, order_date::DATE AS sale_date, sum(amount) AS earned
    FROM dated_sales JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category, unnest(generate_series(
               min(sale_date), (SELECT max(sale_date) FROM daily), INTERVAL 1 DAY
           ))::DATE AS sale_date
    FROM daily GROUP BY category
), judged AS (
    SELECT category, sale_date, coalesce(earned, 0)::DECIMAL(28, 8) AS amount,
           count(*) OVER recent AS days, quantile_cont(amount, 0.25) OVER recent AS q1,
           quantile_cont(amount, 0.75) OVER recent AS q3
    FROM calendar LEFT JOIN daily USING (category, sale_date)
    WINDOW recent AS (
        PARTITION BY category ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT category, sale_date, amount::DOUBLE AS revenue,
       (q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence,
       if(amount < q1, 'low', 'high') AS direction
FROM judged
WHERE days = 30 AND amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
