-- uses: distinct_lines
SELECT * EXCLUDE (exact_amount), (quantity < 0) IS TRUE AS is_return,
       exact_amount::DOUBLE AS line_amount
FROM distinct_lines
