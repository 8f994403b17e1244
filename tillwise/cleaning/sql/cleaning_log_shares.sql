-- uses: clean_order_items, clean_reviews, clean_products
SELECT step, metric, affected_rows, base_rows, affected_rows / nullif(base_rows, 0) AS share,
       printf('%.' || digits || 'f%%',
              floor(affected_rows * 10 ** (digits + 2) / nullif(base_rows, 0) + 0.5) / 10 ** digits
       ) AS share_text
FROM (
    SELECT 'order_items', 'duplicates_removed',
           count(*) - (SELECT count(*) FROM clean_order_items), count(*), 2 FROM order_items
    UNION ALL
    SELECT 'order_items', 'returns', count(*) FILTER (is_return), count(*), 2 FROM clean_order_items
    UNION ALL
    SELECT 'reviews', 'missing_text', count(*) - count(review_text), count(*), 1 FROM clean_reviews
    UNION ALL
    SELECT 'products', 'outliers', count(*) FILTER (price_outlier), count(*), 2 FROM clean_products
) AS counts (step, metric, affected_rows, base_rows, digits)
