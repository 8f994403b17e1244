-- Positive lines as posted. The reports round a quotient a / b as (2a + b) // 2b on whole
-- numbers, because a decimal division would go through floating point.
SELECT *, quantity::DECIMAL(20, 0) * unit_price * (1 - discount) AS amount
FROM order_items
WHERE quantity > 0
