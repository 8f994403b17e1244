-- uses: rfm_segments
WITH sorted AS (
    SELECT list(frequency ORDER BY frequency) AS ascending FROM rfm_segments
), edges AS (
    -- Five times each edge, which keeps the interpolation in whole numbers.
    SELECT DISTINCT
        ascending[fifths // 5 + 1] * (5 - fifths % 5)
            + ascending[(fifths + 4) // 5 + 1] * (fifths % 5) AS edge
    FROM (SELECT ascending, unnest(range(6)) * (len(ascending) - 1) AS fifths FROM sorted)
), buckets AS (
    SELECT 'score' AS method, f_score AS bucket FROM rfm_segments
    UNION ALL
    SELECT 'merged', (SELECT greatest(count(*) - 1, 0) FROM edges WHERE edge < 5 * frequency)
    FROM rfm_segments
)
SELECT method, bucket::INT AS bucket, count(*) AS customer_count FROM buckets GROUP BY ALL
