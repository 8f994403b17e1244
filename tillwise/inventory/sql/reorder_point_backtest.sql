-- uses: daily_demand, reorder_points
WITH windows AS (
    SELECT product_id,
           unnest((
               SELECT generate_series(min(day), max(day) - 13, INTERVAL 1 DAY) FROM daily_demand
           ))::DATE AS first_day
    FROM reorder_points
), demands AS (
    SELECT product_id, day - days_in::INT AS first_day, sum(units) AS demand
    FROM (SELECT *, unnest(range(14)) AS days_in FROM daily_demand)
    GROUP BY ALL
)
SELECT product_id, stock_units, recommended_reorder_point, count(*) AS window_count,
       max(demand)::BIGINT AS peak_demand,
       count(*) FILTER (coalesce(demand, 0) > stock_units) AS windows_over_stock,
       count(*) FILTER (demand > recommended_reorder_point) AS windows_over_reorder_point
FROM reorder_points JOIN windows USING (product_id) LEFT JOIN demands USING (product_id, first_day)
GROUP BY ALL
