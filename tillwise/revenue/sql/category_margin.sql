-- uses: order_lines
SELECT category, sum(amount)::DOUBLE AS net_revenue,
       coalesce(sum(quantity::DECIMAL(20, 0) * cost), 0)::DOUBLE AS net_cost,
       (net_revenue - net_cost) / nullif(net_revenue, 0) AS effective_margin_pct
FROM order_lines JOIN products USING (product_id)
WHERE category IS NOT NULL
GROUP BY category
ORDER BY effective_margin_pct DESC NULLS LAST, category
