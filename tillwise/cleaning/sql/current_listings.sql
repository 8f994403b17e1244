-- uses: catalog_rows
SELECT * EXCLUDE (row_id)
FROM catalog_rows
WHERE product_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id)
