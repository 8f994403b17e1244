-- uses: distinct_lines
WITH postings AS (
    SELECT category, quantity,
           coalesce(quantity::DECIMAL(20, 0) * order_items.unit_price * (1 - discount), 0)
               AS amount,
           (order_id IN (SELECT order_id FROM shop_orders)) IS TRUE AS known,
           order_item_id NOT IN (SELECT order_item_id FROM distinct_lines) AS repeated
    FROM order_items JOIN products USING (product_id)
)
SELECT category,
       sum(if(quantity > 0, amount, 0))::DOUBLE AS posted_gross,
       sum(if(quantity > 0 AND NOT known, amount, 0))::DOUBLE AS orphan_amount,
       sum(if(quantity > 0 AND known, amount, 0))::DOUBLE AS reported_gross,
       sum(if(quantity > 0 AND known AND repeated, amount, 0))::DOUBLE AS repeat_amount,
       sum(if(quantity > 0 AND known AND NOT repeated, amount, 0))::DOUBLE AS clean_gross,
       sum(if(quantity < 0 AND known AND NOT repeated, amount, 0))::DOUBLE AS return_amount,
       sum(if(known AND NOT repeated, amount, 0))::DOUBLE AS net_revenue
FROM postings
GROUP BY category
