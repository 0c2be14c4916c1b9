SELECT v.product_id, variant_id, short_name, lot_flag, company_id, location_id, sheet_id, lot_id
FROM stock_counts JOIN product_variants v USING (variant_id)
WHERE inactive_flag = 'F'
