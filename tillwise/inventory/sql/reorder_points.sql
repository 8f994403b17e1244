-- uses: daily_demand, current_listings
SELECT product_id, count(*) AS sale_days, avg(units) AS mean_daily_demand,
       stddev_samp(units) AS std_daily_demand, stock_units,
       ceil(14 * mean_daily_demand + 2 * std_daily_demand * sqrt(14))::BIGINT
           AS recommended_reorder_point
FROM daily_demand JOIN current_listings USING (product_id) SEMI JOIN products USING (product_id)
WHERE stock_units IS NOT NULL
GROUP BY product_id, stock_units
HAVING sale_days >= 40
