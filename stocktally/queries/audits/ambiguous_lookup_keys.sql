WITH targets (kind, key1, key2, product_id, variant_id) AS (
    SELECT 'barcode', barcode::VARCHAR, '', product_id, variant_id FROM product_variants
    UNION SELECT 'barcode', barcode::VARCHAR, '', product_id, variant_id FROM box_barcodes
    UNION SELECT 'external_id', external_id::VARCHAR, '', product_id, variant_id FROM product_variants
    UNION SELECT 'variant_id', variant_id::VARCHAR, '', product_id, variant_id FROM product_variants
    UNION SELECT 'legacy_code', product_code, variant_code, product_id, variant_id FROM product_crosswalk
)
SELECT kind, key1, key2, count(*) AS targets,
    min([product_id, variant_id])[1] AS product_id, min([product_id, variant_id])[2] AS variant_id
FROM targets
WHERE COLUMNS(*) IS NOT NULL
GROUP BY kind, key1, key2
HAVING count(*) > 1
