-- uses: rfm_segments
SELECT customer_id, monetary, m_score AS score FROM rfm_segments
