-- uses: dated_sales
WITH points AS (
    SELECT product_id, sum(amount)::DOUBLE AS y,
           row_number() OVER (PARTITION BY product_id ORDER BY month_start) - 1 AS x
    FROM dated_sales
    GROUP BY product_id, month_start
), fits AS (
    SELECT product_id, count(*) AS month_count,
           regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY product_id
    HAVING month_count >= 3
)
SELECT product_id, month_count, intercept, slope,
       intercept + slope * month_count AS forecast_1,
       intercept + slope * (month_count + 1) AS forecast_2,
       1.96 * sqrt(sum((y - intercept - slope * x) ** 2) / (month_count - 2)) AS band
FROM fits JOIN points USING (product_id)
GROUP BY product_id, month_count, intercept, slope
