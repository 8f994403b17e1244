-- uses: clean_order_items, clean_reviews, clean_products, legacy_row_outcomes
-- uses: catalog_reconciliation, return_rate_crosscheck, category_month_pivot
-- uses: weekly_active_customers
WITH steps (step, figures) AS (
    SELECT 'load', MAP {
        'customers': (SELECT count(*) FROM customers)::DOUBLE,
        'products': (SELECT count(*) FROM products),
        'shop_orders': (SELECT count(*) FROM shop_orders),
        'order_items': (SELECT count(*) FROM order_items),
        'reviews': (SELECT count(*) FROM reviews),
        'web_sessions': (SELECT count(*) FROM web_sessions)
    }
    UNION ALL
    SELECT 'order_items', MAP {
        'duplicates_removed': (SELECT count(*) FROM order_items) - count(*),
        'returns': count(*) FILTER (is_return)
    } FROM clean_order_items
    UNION ALL
    SELECT 'reviews', MAP {
        'dropped': (SELECT count(*) FROM reviews) - count(*),
        'missing_text': count(*) FILTER (NOT has_text)
    } FROM clean_reviews
    UNION ALL
    SELECT 'reviews', MAP {'rating=' || rating: count(*)}
    FROM reviews WHERE rating < 1 OR rating > 5 GROUP BY rating
    UNION ALL
    SELECT 'products', MAP {
        'q1': q1::DOUBLE, 'q3': q3, 'lower_fence': lower_fence, 'upper_fence': upper_fence,
        'outliers': (SELECT count(*) FROM clean_products WHERE price_outlier)
    } FROM list_price_fences
    UNION ALL
    SELECT 'customers', MAP {
        'city_missing': count(*) - count(city),
        'age_missing': count(*) - count(age),
        'gender_missing': count(*) - count(gender)
    } FROM customers
    UNION ALL
    SELECT 'legacy', MAP {
        'blank': count(*) FILTER (outcome = 'blank'),
        'junk': count(*) FILTER (outcome = 'junk'),
        'email_duplicate': count(*) FILTER (outcome = 'email_duplicate'),
        'name_city_duplicate': count(*) FILTER (outcome = 'name_city_duplicate'),
        'kept': count(*) FILTER (outcome = 'kept')
    } FROM legacy_row_outcomes
    UNION ALL
    SELECT 'legacy', MAP {
        'email_missing': count(*) - count(email), 'date_missing': count(*) - count(signup_date)
    } FROM standardized_legacy WHERE dropped_as IS NULL
    UNION ALL
    SELECT 'catalog', MAP {
        'product_keys': product_keys, 'catalog_keys': catalog_keys, 'in_both': in_both,
        'product_only': product_only, 'catalog_only': catalog_only
    } FROM catalog_reconciliation
    UNION ALL
    SELECT 'crosscheck', MAP {
        'raw_return_rate': raw_return_rate, 'clean_return_rate': clean_return_rate
    } FROM return_rate_crosscheck
    UNION ALL
    SELECT 'pivot', MAP {
        'categories': count(DISTINCT category), 'months': count(DISTINCT year_month)
    } FROM category_month_pivot
    UNION ALL
    SELECT 'weekly', MAP {
        'weeks': count(*), 'min_active': min(active_customers), 'max_active': max(active_customers)
    } FROM weekly_active_customers
)
SELECT step, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value FROM steps
