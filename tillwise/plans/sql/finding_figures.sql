-- uses: segment_summary, seasonality_profile, category_margin, rating_repeat_correlation
-- uses: session_conversion, revenue_forecast, reorder_points, gross_vs_net
-- The findings without their detail, which rests on estimated stock-out chances.
WITH answers (insight, subject, figures) AS (
    (SELECT 1, segment, MAP {'revenue': revenue, 'mean_age': mean_age}
     FROM segment_summary ORDER BY revenue DESC, segment LIMIT 1)
    UNION ALL
    SELECT 2, calendar_month::VARCHAR, MAP {'mean_revenue': mean_revenue}
    FROM seasonality_profile WHERE is_peak
    UNION ALL
    (SELECT 3, category, MAP {'effective_margin_pct': effective_margin_pct}
     FROM category_margin WHERE effective_margin_pct IS NOT NULL
     ORDER BY effective_margin_pct DESC, category LIMIT 1)
    UNION ALL
    SELECT 4, coalesce(strength, 'undefined'), MAP {'pearson_r': pearson_r}
    FROM rating_repeat_correlation
    UNION ALL
    (SELECT 5, country || ' / ' || device AS cell, MAP {'conversion_rate': conversion_rate}
     FROM session_conversion ORDER BY conversion_rate DESC, cell LIMIT 1)
    UNION ALL
    SELECT 6, month_index::VARCHAR,
           MAP {'fitted': fitted, 'band_low': band_low, 'band_high': band_high}
    FROM revenue_forecast WHERE actual IS NULL
    UNION ALL
    SELECT 7, 'all', MAP {'product_count': least(count(*), 5)} FROM reorder_points
    UNION ALL
    SELECT 8, 'all', MAP {'gross': gross, 'net': net, 'overstatement': overstatement}
    FROM gross_vs_net
)
SELECT insight, subject, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM answers
