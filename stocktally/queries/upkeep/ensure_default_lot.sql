SELECT product_id, variant_id, 'GERAL' AS lot_id FROM product_variants WHERE lot_flag = 'T'
EXCEPT
SELECT product_id, variant_id, lot_id FROM product_lots
