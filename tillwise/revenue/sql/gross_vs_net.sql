-- uses: order_lines
SELECT coalesce(sum(amount) FILTER (quantity > 0), 0)::DOUBLE AS gross,
       coalesce(sum(amount), 0)::DOUBLE AS net,
       (gross - net) / nullif(gross, 0) AS overstatement
FROM order_lines
