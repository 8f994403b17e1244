SELECT *, quantity::DECIMAL(20, 0) * unit_price * (1 - discount) AS exact_amount
FROM order_items
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id, quantity, unit_price, discount ORDER BY order_item_id
) = 1
