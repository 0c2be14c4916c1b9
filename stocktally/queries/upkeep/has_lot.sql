SELECT DISTINCT v.product_id, v.variant_id, if(l.product_id IS NULL, 'N', 'S') AS has_lot
FROM product_variants v LEFT JOIN product_lots l USING (product_id, variant_id)
