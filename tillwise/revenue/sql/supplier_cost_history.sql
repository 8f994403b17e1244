-- uses: ingest_catalog_drops
WITH daily AS (
    SELECT product_id, file_date, catalog_cost FROM ingest_catalog_drops
    WHERE status = 'ok' AND catalog_cost IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id, file_date)
), changes AS (
    SELECT *, lag(catalog_cost) OVER (PARTITION BY product_id ORDER BY file_date) AS previous_cost
    FROM daily
    QUALIFY catalog_cost IS DISTINCT FROM previous_cost
)
SELECT product_id, (row_number() OVER by_day)::INTEGER AS version_no, file_date AS valid_from,
       lead(file_date) OVER by_day AS valid_to, catalog_cost, previous_cost
FROM changes
WINDOW by_day AS (PARTITION BY product_id ORDER BY file_date)
