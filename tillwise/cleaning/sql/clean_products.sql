-- uses: list_price_fences, current_listings
SELECT products.*,
       NOT EXISTS (
           SELECT 1 FROM list_price_fences WHERE unit_price BETWEEN lower_fence AND upper_fence
       ) AS price_outlier,
       catalog_price, catalog_cost, stock_units,
       listing.product_id IS NOT NULL AS in_supplier_catalog
FROM products LEFT JOIN current_listings AS listing USING (product_id)
