SELECT audit, product_id, variant_id, short_name, lot_flag, quantity, unit_cost, company_id, company_name,
    location_id, location_name, sheet_id, lot_id
FROM (
    SELECT 'inactive_product' AS audit, * FROM $audit_inactive_product
    UNION ALL BY NAME SELECT 'missing_cost' AS audit, * FROM $audit_missing_cost
    UNION ALL BY NAME SELECT 'unknown_lot' AS audit, * FROM $audit_unknown_lot
    UNION ALL BY NAME SELECT 'missing_lot' AS audit, * FROM $audit_missing_lot
    UNION ALL BY NAME SELECT 'unexpected_lot' AS audit, * FROM $audit_unexpected_lot
)
