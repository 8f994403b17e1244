-- uses: sales, valid_ratings
SELECT count(*) AS customer_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson_r,
       CASE WHEN abs(pearson_r) < 0.3 THEN 'weak' WHEN abs(pearson_r) < 0.6 THEN 'moderate'
            WHEN pearson_r IS NOT NULL THEN 'strong' END AS strength,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT customer_id, sum(rating) / count(*) AS x FROM valid_ratings GROUP BY ALL)
JOIN (SELECT customer_id, count(DISTINCT order_id) AS y FROM sales GROUP BY ALL) USING (customer_id)
