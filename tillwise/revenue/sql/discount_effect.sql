-- uses: clean_order_items
WITH lines AS (
    SELECT category, (product_id, date_trunc('month', order_date)) AS grp,
           quantity, item.unit_price, discount
    FROM clean_order_items item JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE quantity > 0 AND item.unit_price IS NOT NULL AND discount IS NOT NULL
      AND order_date IS NOT NULL AND category IS NOT NULL
), centred AS (
    SELECT *, (discount * count(*) OVER own - sum(discount) OVER own) / count(*) OVER own AS x,
           quantity - avg(quantity) OVER own AS y
    FROM lines
    WINDOW own AS (PARTITION BY grp)
), slopes AS (
    SELECT category, sum(x * y) / nullif(sum(x * x), 0) AS slope FROM centred GROUP BY category
)
SELECT category, count(*) AS line_count, count(*) FILTER (discount > 0) AS discounted_lines,
       sum(quantity::HUGEINT * unit_price * discount)::DOUBLE AS discount_cost,
       count(DISTINCT grp) AS group_count, slope,
       sqrt(sum((y - slope * x) ** 2) / nullif(line_count - group_count - 1, 0) / sum(x * x))
           AS slope_error
FROM centred JOIN slopes USING (category)
GROUP BY category, slope
