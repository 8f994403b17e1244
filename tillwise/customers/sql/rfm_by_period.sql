-- uses: sales
-- Features, scores and segments for two periods: 'now', and 'then' for all before 2024.
WITH members AS (
    SELECT 'now' AS period, customer_id FROM customers
    UNION ALL
    SELECT 'then', customer_id FROM customers WHERE year(signup_date) < 2024
), placed AS (
    SELECT *, max(order_date) OVER (PARTITION BY period) AS snapshot
    FROM (
        SELECT 'now' AS period, order_id, order_date FROM shop_orders
        UNION ALL
        SELECT 'then', order_id, order_date FROM shop_orders WHERE year(order_date) < 2024
    )
), bought AS (
    SELECT period, customer_id, count(DISTINCT order_id) AS orders, sum(amount) AS spend,
           (epoch_us(max(snapshot)) - epoch_us(max(sales.order_date))) // 86400000000 AS idle
    FROM sales JOIN placed USING (order_id)
    GROUP BY period, customer_id
), features AS (
    SELECT period, customer_id,
           coalesce(idle, max(idle) OVER (PARTITION BY period) + 1, 0) AS recency_days,
           coalesce(orders, 0) AS frequency, coalesce(spend, 0) AS monetary
    FROM members LEFT JOIN bought USING (period, customer_id)
), ranks AS (
    SELECT *, count(*) OVER (PARTITION BY period) - 1 AS last_place,
           rank() OVER (PARTITION BY period ORDER BY recency_days) - 1 AS r_place,
           rank() OVER (PARTITION BY period ORDER BY frequency) - 1 AS f_place,
           rank() OVER (PARTITION BY period ORDER BY monetary) - 1 AS m_place
    FROM features
), scores AS (
    -- An edge is below a value exactly if its interpolated place is below the value's first place.
    SELECT period, customer_id, recency_days, frequency, monetary,
           (5 - len([q FOR q IN [1, 2, 3, 4] IF q * last_place < 5 * r_place]))::INT AS r_score,
           (1 + len([q FOR q IN [1, 2, 3, 4] IF q * last_place < 5 * f_place]))::INT AS f_score,
           (1 + len([q FOR q IN [1, 2, 3, 4] IF q * last_place < 5 * m_place]))::INT AS m_score
    FROM ranks
)
SELECT *, (r_score + 2 * f_score + 2 * m_score) / 5 AS rfm_score,
       CASE WHEN (r_score, f_score, m_score) = (5, 1, 1) THEN 'Churned'
            WHEN rfm_score >= 4.2 THEN 'Champions'
            WHEN rfm_score >= 3.4 THEN 'Loyal'
            WHEN rfm_score >= 2.6 THEN 'Potential'
            WHEN rfm_score >= 1.8 THEN 'At Risk'
            ELSE 'Churned' END AS segment
FROM scores
