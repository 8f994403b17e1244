-- uses: ingest_catalog_drops, reorder_points
SELECT product_id, file_date, latest.stock_units, recommended_reorder_point,
       recommended_reorder_point - latest.stock_units AS shortfall
FROM (
    FROM ingest_catalog_drops
    WHERE stock_units IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_date DESC, line_id DESC) = 1
) AS latest
JOIN reorder_points USING (product_id)
WHERE latest.stock_units < recommended_reorder_point
