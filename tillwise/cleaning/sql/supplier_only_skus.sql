-- uses: catalog_rows
SELECT * FROM catalog_rows ANTI JOIN products USING (product_id)
