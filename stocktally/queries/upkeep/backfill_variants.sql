SELECT DISTINCT product_id, product_id AS variant_id, product_id + 222222222 AS barcode,
    'PRODUTO_GENERICO' AS short_name, '' AS variant_name
FROM products ANTI JOIN product_variants USING (product_id)
