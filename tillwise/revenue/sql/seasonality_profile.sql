-- uses: monthly_revenue_series
SELECT *, row_number() OVER (ORDER BY mean_revenue DESC, calendar_month) = 1 AS is_peak
FROM (
    SELECT month(month_start)::INT AS calendar_month, count(*) AS year_count,
           avg(revenue) AS mean_revenue
    FROM monthly_revenue_series
    GROUP BY ALL
)
