-- uses: observed_months
WITH fitted AS (
    SELECT *,
           CASE WHEN count(*) OVER () > 1 THEN regr_slope(actual, month_index) OVER () END AS b,
           avg(actual) OVER () - b * avg(month_index) OVER () AS a,
           avg(actual) OVER () AS mean
    FROM observed_months
)
SELECT count(*) AS month_count, max(a) AS intercept, max(b) AS slope,
       CASE WHEN min(actual) < max(actual)
            THEN 1 - sum((actual - a - b * month_index) ** 2) / sum((actual - mean) ** 2)
       END AS r_squared,
       sqrt(sum((actual - a - b * month_index) ** 2) / greatest(count(*) - 2, 1)) AS resid_std
FROM fitted
