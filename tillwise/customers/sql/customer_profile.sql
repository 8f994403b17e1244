-- uses: rfm_segments, order_lines, sales, valid_ratings
WITH spending AS (
    SELECT customer_id, sum(if(quantity > 0, amount, 0)) AS gross, sum(amount) AS net,
           count(*) FILTER (quantity < 0) AS returned
    FROM order_lines
    GROUP BY customer_id
), categories AS (
    SELECT customer_id, category AS top_category
    FROM sales JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
), ratings AS (
    SELECT customer_id, count(*) AS given, avg(rating) AS avg_rating FROM valid_ratings GROUP BY ALL
), visits AS (
    SELECT customer_id, count(DISTINCT session_id) AS made FROM web_sessions GROUP BY ALL
), devices AS (
    SELECT customer_id, device AS top_device
    FROM (SELECT DISTINCT * FROM web_sessions WHERE device IS NOT NULL)
    GROUP BY customer_id, device
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, device) = 1
)
SELECT customer_id, segment, coalesce(gross, 0)::DOUBLE AS gross_spend,
       coalesce(net, 0)::DOUBLE AS net_spend, coalesce(returned, 0) AS return_lines, top_category,
       coalesce(given, 0) AS review_count, avg_rating,
       coalesce(made, 0) AS session_count, top_device
FROM rfm_segments
LEFT JOIN spending USING (customer_id)
LEFT JOIN categories USING (customer_id)
LEFT JOIN ratings USING (customer_id)
LEFT JOIN visits USING (customer_id)
LEFT JOIN devices USING (customer_id)
