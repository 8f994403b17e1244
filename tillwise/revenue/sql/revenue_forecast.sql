-- uses: observed_months, revenue_trend_fit
WITH timeline AS (
    SELECT month_index, month_start, actual FROM observed_months
    UNION ALL
    SELECT month_index + ahead, (month_start + to_months(ahead))::DATE, NULL
    FROM (SELECT *, unnest([1, 2]) AS ahead FROM (FROM observed_months ORDER BY 1 DESC LIMIT 1))
), fitted AS (
    SELECT *, (SELECT intercept + slope * month_index FROM revenue_trend_fit) AS fitted,
           (SELECT 1.96 * resid_std FROM revenue_trend_fit WHERE actual IS NULL) AS band
    FROM timeline
)
SELECT * EXCLUDE (band), fitted - band AS band_low, fitted + band AS band_high FROM fitted
