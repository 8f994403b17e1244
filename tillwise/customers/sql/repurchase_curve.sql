-- uses: sales
WITH sale_days AS (
    SELECT category, list_sort(list(DISTINCT order_date::DATE)) AS days
    FROM sales JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND category IS NOT NULL
    GROUP BY customer_id, category
), waits AS (
    SELECT category, len(days) > 1 AS came_back,
           (coalesce(days[2], (SELECT max(order_date)::DATE FROM shop_orders)) - days[1])::INTEGER
               AS wait_days
    FROM sale_days
), counts AS (
    SELECT category, wait_days,
           (SELECT count(*) FROM waits longer
            WHERE longer.category = own.category AND longer.wait_days >= own.wait_days) AS waiting,
           count(*) FILTER (came_back) AS repurchased, count(*) FILTER (NOT came_back) AS censored
    FROM waits own
    GROUP BY category, wait_days
)
SELECT *, 1 - product(1 - repurchased / waiting) OVER (PARTITION BY category ORDER BY wait_days)
              AS share_back
FROM counts
