-- uses: dated_sales
WITH points AS (
    SELECT category, month_start, sum(amount)::DOUBLE AS y,
           row_number() OVER (PARTITION BY category ORDER BY month_start) - 1 AS x
    FROM dated_sales JOIN products USING (product_id)
    GROUP BY category, month_start
), histories AS (
    SELECT target.category, target.month_start, target.y AS actual, target.x AS n, past.x, past.y,
           regr_intercept(past.y, past.x) OVER fit AS a, regr_slope(past.y, past.x) OVER fit AS b
    FROM points target JOIN points past ON past.category = target.category AND past.x < target.x
    WHERE target.x >= 12
    WINDOW fit AS (PARTITION BY target.category, target.x)
)
SELECT category, month_start, actual, max(a + b * n) AS forecast,
       1.96 * sqrt(sum((y - a - b * x) ** 2) / (n - 2)) AS band,
       abs(actual - forecast) <= band + 0.001 AS within_band
FROM histories
GROUP BY category, month_start, actual, n
