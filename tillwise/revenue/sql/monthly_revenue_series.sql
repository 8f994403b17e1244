-- uses: observed_months
SELECT month_start, coalesce(actual, 0) AS revenue, actual IS NOT NULL AS observed
FROM (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM observed_months
)
LEFT JOIN observed_months USING (month_start)
