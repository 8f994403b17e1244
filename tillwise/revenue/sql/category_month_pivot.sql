-- uses: order_lines
WITH cells AS (
    SELECT category, strftime(month_start, '%Y-%m') AS year_month, sum(amount) AS amount
    FROM order_lines JOIN products USING (product_id)
    WHERE (quantity < 0) IS NOT TRUE AND order_date IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT category, unnest((SELECT list(DISTINCT year_month) FROM cells)) AS year_month
    FROM (SELECT DISTINCT category FROM cells)
)
SELECT category, year_month, round(coalesce(amount, 0), 2)::DOUBLE AS revenue
FROM grid LEFT JOIN cells USING (category, year_month)
