-- uses: dated_sales, supplier_cost_history
SELECT s.product_id, month_start, count(*) AS line_count, count(catalog_cost) AS covered_lines,
       sum(amount)::DOUBLE AS revenue,
       coalesce(sum(quantity::DECIMAL(20, 0) * cost), 0)::DOUBLE AS book_cost,
       coalesce(sum(quantity::DECIMAL(20, 0) * coalesce(catalog_cost, cost)), 0)::DOUBLE
           AS dated_cost,
       count(*) FILTER (exact_amount < quantity * coalesce(catalog_cost, cost)) AS loss_lines
FROM dated_sales s
JOIN products p ON p.product_id = s.product_id
LEFT JOIN supplier_cost_history h
    ON h.product_id = s.product_id AND order_date::DATE >= valid_from
   AND order_date::DATE < coalesce(valid_to, DATE '9999-12-31')
GROUP BY s.product_id, month_start
