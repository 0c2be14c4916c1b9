SELECT barcode, product_id, variant_id, source,
    count(DISTINCT (product_id, variant_id)) OVER (PARTITION BY barcode) AS candidates
FROM (
    SELECT barcode, product_id, variant_id, 'unit' AS source FROM product_variants
    UNION ALL
    SELECT barcode, product_id, variant_id, 'box' FROM box_barcodes
)
WHERE barcode IS NOT NULL AND product_id IS NOT NULL AND variant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY source DESC, product_id, variant_id) = 1
