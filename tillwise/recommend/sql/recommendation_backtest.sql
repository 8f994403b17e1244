-- uses: dated_sales
WITH history AS (
    FROM dated_sales WHERE order_date < DATE '2024-10-01' AND product_id IS NOT NULL
), listed AS (
    SELECT product_id, count(*) AS lines FROM history GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 80
), owned AS (
    SELECT customer_id, product_id, sum(quantity) AS units,
           units / sqrt(sum(units ** 2) OVER (PARTITION BY product_id)) AS weight
    FROM history SEMI JOIN listed USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, product_id
), cosines AS (
    SELECT a.product_id, b.product_id AS other, sum(a.weight * b.weight) AS similarity
    FROM owned a JOIN owned b USING (customer_id)
    GROUP BY ALL
), scores AS (
    SELECT customer_id, other AS product_id, sum(similarity * units) AS score
    FROM owned JOIN cosines USING (product_id)
    GROUP BY customer_id, other
), later AS (
    SELECT DISTINCT customer_id, product_id, true AS bought
    FROM dated_sales
    WHERE order_date >= DATE '2024-10-01'
), offers AS (
    SELECT customer_id, bought,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY round(coalesce(score, 0), 9) DESC, product_id
           ) AS by_similarity,
           row_number() OVER (PARTITION BY customer_id ORDER BY lines DESC, product_id) AS by_lines
    FROM (
        SELECT customer_id, unnest((SELECT list(product_id) FROM listed)) AS product_id
        FROM (SELECT DISTINCT customer_id FROM owned)
    )
    JOIN listed USING (product_id)
    ANTI JOIN owned USING (customer_id, product_id)
    LEFT JOIN scores USING (customer_id, product_id)
    LEFT JOIN later USING (customer_id, product_id)
), hits AS (
    SELECT count(DISTINCT customer_id) AS evaluated_customers,
           count(DISTINCT customer_id) FILTER (by_similarity <= 3) AS similarity,
           count(DISTINCT customer_id) FILTER (by_lines <= 3) AS popular
    FROM offers
    WHERE bought
)
SELECT method, evaluated_customers, hit_customers,
       hit_customers / nullif(evaluated_customers, 0) AS hit_rate
FROM hits UNPIVOT (hit_customers FOR method IN (similarity, popular))
