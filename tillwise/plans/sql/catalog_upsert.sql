-- uses: current_listings, ingest_catalog_drops
SELECT product_id, catalog_name, category, catalog_price, catalog_cost, stock_units,
       file_date, line_id
FROM (FROM current_listings UNION ALL BY NAME FROM ingest_catalog_drops WHERE status = 'ok')
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY file_date DESC NULLS LAST, line_id DESC
) = 1
