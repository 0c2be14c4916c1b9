SELECT v.product_id, variant_id, short_name, quantity, unit_cost, company_id, company_name, location_id,
    location_name, sheet_id
FROM stock_counts
JOIN product_variants v USING (variant_id)
JOIN companies USING (company_id)
JOIN stock_locations USING (location_id)
WHERE inactive_flag = 'T'
