-- uses: distinct_lines
SELECT * EXCLUDE (exact_amount) FROM distinct_lines
