WITH loaded AS (FROM $import_gated WHERE failed_gate IS NULL)
SELECT 'kept' AS origin, sheet_id, line_no, company_id, location_id, product_id, variant_id, lot_id,
    processed_flag, count_date, quantity, unit_cost
FROM stock_counts c
WHERE processed_flag <> 'F' OR NOT EXISTS (
    FROM loaded n WHERE n.company_id = c.company_id AND n.location_id = c.location_id AND n.count_date = c.count_date
)
UNION ALL
SELECT 'new', sheet_id + (SELECT coalesce(max(sheet_id), 0) FROM stock_counts), line_no, company_id, location_id,
    product_id, variant_id, NULL, 'F', count_date, quantity, unit_cost
FROM loaded
