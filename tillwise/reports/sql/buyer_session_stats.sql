SELECT device,
       sign(minutes) * ((abs(minutes * 200)::HUGEINT + timed) // (2 * timed)) / 100
           AS avg_duration_minutes,
       sign(pages) * ((abs(pages * 200) + paged) // (2 * paged)) / 100 AS avg_pages_viewed,
       session_count
FROM (
    SELECT device, count(*) AS session_count,
           sum(duration_minutes) AS minutes, nullif(count(duration_minutes), 0) AS timed,
           sum(pages_viewed) AS pages, nullif(count(pages_viewed), 0) AS paged
    FROM web_sessions SEMI JOIN shop_orders USING (customer_id)
    GROUP BY device
)
ORDER BY avg_duration_minutes DESC NULLS LAST, device NULLS FIRST
