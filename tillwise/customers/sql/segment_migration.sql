-- uses: rfm_by_period
SELECT coalesce(earlier.segment, 'New') AS from_segment, present.segment AS to_segment,
       count(*) AS customer_count,
       sum(present.monetary - coalesce(earlier.monetary, 0))::DOUBLE AS added_revenue
FROM (FROM rfm_by_period WHERE period = 'now') AS present
LEFT JOIN (FROM rfm_by_period WHERE period = 'then') AS earlier USING (customer_id)
GROUP BY ALL
