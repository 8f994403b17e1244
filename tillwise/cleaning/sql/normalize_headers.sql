-- uses: catalog_rows
SELECT * FROM catalog_rows
