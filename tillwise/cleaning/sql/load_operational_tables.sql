WITH counts AS (
    SELECT 'customers' AS table_name, to_json(c) AS filled
    FROM (SELECT count(COLUMNS(*)), count(*) AS n FROM customers) c
    UNION ALL
    SELECT 'products', to_json(c)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n FROM products) c
    UNION ALL
    SELECT 'shop_orders', to_json(c)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n FROM shop_orders) c
    UNION ALL
    SELECT 'order_items', to_json(c)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n FROM order_items) c
    UNION ALL
    SELECT 'reviews', to_json(c)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n FROM reviews) c
    UNION ALL
    SELECT 'web_sessions', to_json(c)
    FROM (SELECT count(COLUMNS(*)), count(*) AS n FROM web_sessions) c
)
SELECT table_name, column_name, list_position(json_keys(filled), column_name)::INT AS column_no,
       (filled ->> 'n')::BIGINT AS row_count,
       row_count - (filled ->> column_name)::BIGINT AS null_count
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM counts)
WHERE column_name <> 'n'
