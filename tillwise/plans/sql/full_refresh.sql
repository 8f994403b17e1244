-- uses: cleaning_stage, modeling_stage, segment_summary, rolling_daily_revenue
-- uses: seasonality_profile, category_margin, session_conversion, revenue_forecast
-- uses: finding_figures
SELECT 'cleaning' AS stage, output, row_count FROM cleaning_stage
UNION ALL SELECT 'modeling', output, row_count FROM modeling_stage
UNION ALL SELECT 'insights', 'segment_summary', count(*) FROM segment_summary
UNION ALL SELECT 'insights', 'rolling_daily_revenue', count(*) FROM rolling_daily_revenue
UNION ALL SELECT 'insights', 'seasonality_profile', count(*) FROM seasonality_profile
UNION ALL SELECT 'insights', 'category_margin', count(*) FROM category_margin
UNION ALL SELECT 'insights', 'rating_repeat_correlation', 1
UNION ALL SELECT 'insights', 'session_conversion', count(*) FROM session_conversion
UNION ALL SELECT 'insights', 'revenue_forecast', count(*) FROM revenue_forecast
UNION ALL SELECT 'insights', 'top_stockout_risks', least(count(*), 5) FROM reorder_points
UNION ALL SELECT 'insights', 'gross_vs_net', 1
UNION ALL SELECT 'insights', 'findings', count(*) FROM finding_figures
