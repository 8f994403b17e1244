SELECT *, (quantity < 0) IS TRUE AS is_return,
       (quantity::DECIMAL(20, 0) * unit_price * (1 - discount))::DOUBLE AS line_amount
FROM order_items
