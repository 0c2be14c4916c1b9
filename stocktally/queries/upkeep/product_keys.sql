WITH entries AS (
    SELECT 'CPD' AS key_mode, product_id::VARCHAR AS key1, variant_id::VARCHAR AS key2, product_id, variant_id
    FROM product_variants
    UNION ALL SELECT 'CPE', external_id::VARCHAR, '', product_id, variant_id FROM product_variants
    UNION ALL SELECT 'CBA', barcode::VARCHAR, '', product_id, variant_id FROM $barcode_index
    UNION ALL SELECT 'CCO', product_code, variant_code, product_id, variant_id
    FROM product_crosswalk SEMI JOIN product_variants USING (product_id, variant_id)
)
SELECT *, EXISTS (
    FROM product_variants v WHERE v.product_id = e.product_id AND v.variant_id = e.variant_id AND v.lot_flag = 'T'
) AS lot_controlled
FROM entries e
WHERE key1 IS NOT NULL AND key2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key_mode, key1, key2 ORDER BY product_id, variant_id) = 1
