WITH uses AS (
    SELECT 'stock_counts' AS table_name, product_id, variant_id, company_id, location_id FROM stock_counts
    UNION ALL SELECT 'stock_balances', product_id, variant_id, company_id, location_id FROM stock_balances
    UNION ALL SELECT 'price_policies', product_id, variant_id, company_id, NULL FROM price_policies
    UNION ALL SELECT 'product_lots', product_id, variant_id, NULL, NULL FROM product_lots
    UNION ALL SELECT 'box_barcodes', product_id, variant_id, NULL, NULL FROM box_barcodes
    UNION ALL SELECT 'product_crosswalk', product_id, variant_id, NULL, NULL FROM product_crosswalk
),
missing (table_name, kind, missing_key) AS (
    SELECT table_name, 'variant', product_id || '/' || variant_id
    FROM uses ANTI JOIN product_variants USING (product_id, variant_id)
    UNION ALL
    SELECT table_name, 'company', company_id::VARCHAR FROM uses ANTI JOIN companies USING (company_id)
    UNION ALL
    SELECT table_name, 'location', location_id::VARCHAR FROM uses ANTI JOIN stock_locations USING (location_id)
    UNION ALL
    SELECT 'product_variants', 'product', product_id::VARCHAR
    FROM product_variants ANTI JOIN products USING (product_id)
)
SELECT *, count(*) AS row_count FROM missing WHERE missing_key IS NOT NULL GROUP BY ALL
