-- uses: sales
WITH held AS (
    SELECT DISTINCT order_id, product_id AS id FROM sales WHERE product_id IS NOT NULL
), singles AS (
    SELECT id, count(*) AS n FROM held GROUP BY id
), held_pairs AS (
    SELECT order_id, x.id AS a, y.id AS b, count(*) OVER (PARTITION BY x.id, y.id) AS n
    FROM held x JOIN held y USING (order_id)
    WHERE x.id <> y.id
    QUALIFY n >= 10
), rules (given_product_id, also_given_id, suggested_product_id, basket_count, given) AS (
    SELECT DISTINCT a, NULL::BIGINT, b, held_pairs.n, singles.n
    FROM held_pairs JOIN singles ON id = a
    UNION ALL
    SELECT a, b, id, count(*), n FROM held_pairs JOIN held USING (order_id)
    WHERE a < b AND id NOT IN (a, b) GROUP BY a, b, id, n
)
SELECT given_product_id, also_given_id, suggested_product_id, basket_count,
       basket_count / baskets AS support, basket_count / given AS confidence,
       confidence / (n / baskets) AS lift
FROM rules JOIN singles ON id = suggested_product_id,
     (SELECT count(DISTINCT order_id) AS baskets FROM held)
WHERE basket_count >= 10 AND 4 * basket_count >= given
