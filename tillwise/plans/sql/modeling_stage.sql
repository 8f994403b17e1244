-- uses: rfm_segments, recommend_items, revenue_trend_fit, reorder_points
SELECT output, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'rfm_segments', count(*), sum(rfm_score) FROM rfm_segments
    UNION ALL SELECT 'recommend_items', count(*), sum(score) FROM recommend_items
    UNION ALL SELECT 'revenue_trend_fit', count(*), sum(slope) FROM revenue_trend_fit
    UNION ALL SELECT 'stockout_risk', count(*), sum(recommended_reorder_point) FROM reorder_points
) AS models (output, row_count, total)
