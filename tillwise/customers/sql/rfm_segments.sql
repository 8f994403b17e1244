-- uses: rfm_by_period
SELECT * EXCLUDE (period) REPLACE (monetary::DOUBLE AS monetary)
FROM rfm_by_period
WHERE period = 'now'
