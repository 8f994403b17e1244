-- uses: clean_reviews, sales
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY product_id, customer_id, rating, review_text, review_date
               ORDER BY review_id) AS submission
    FROM clean_reviews
)
SELECT review_id, review.product_id, rating,
       CASE WHEN review.customer_id IS NULL OR review.product_id IS NULL OR review_date IS NULL
                THEN 'uncheckable'
            WHEN submission > 1 THEN 'repeat'
            WHEN order_id IS NOT NULL THEN 'verified'
            ELSE 'unverified' END AS status,
       order_id, (epoch_us(review_date) - epoch_us(order_date)) // 86400000000 AS days_after
FROM numbered review
LEFT JOIN sales ON sales.customer_id = review.customer_id AND sales.product_id = review.product_id
               AND order_date <= review_date
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY order_date DESC, order_id DESC) = 1
