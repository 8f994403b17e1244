SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT quantile_cont(unit_price::DECIMAL(24, 6), 0.25) AS q1,
           quantile_cont(unit_price::DECIMAL(24, 6), 0.75) AS q3
    FROM products
)
