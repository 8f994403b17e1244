-- uses: reorder_points
SELECT product_id, (row_number() OVER (ORDER BY round(cover, 12), product_id))::INT AS cover_rank,
       mean_daily_demand, stock_units, cover AS stock_to_demand_ratio
FROM (SELECT *, stock_units / (14 * mean_daily_demand) AS cover FROM reorder_points)
ORDER BY cover_rank
LIMIT 3
