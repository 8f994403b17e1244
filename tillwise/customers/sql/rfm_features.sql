-- uses: rfm_segments
SELECT customer_id, recency_days, frequency, monetary FROM rfm_segments
