-- uses: distinct_lines
SELECT raw_lines, raw_returns, raw_returns / nullif(raw_lines, 0) AS raw_return_rate,
       clean_lines, clean_returns, clean_returns / nullif(clean_lines, 0) AS clean_return_rate
FROM (
    SELECT count(*) AS raw_lines, count(*) FILTER (quantity < 0) AS raw_returns,
           (SELECT count(*) FROM distinct_lines) AS clean_lines,
           (SELECT count(*) FROM distinct_lines WHERE quantity < 0) AS clean_returns
    FROM order_items SEMI JOIN products USING (product_id)
)
