WITH assessed AS $gated_rows
SELECT row_id, failed_gate, sheet_id, line_no, company_id, location_id, product_id, variant_id, count_date,
    quantity, try_cast(unit_cost AS DECIMAL(15, 6)) AS unit_cost
FROM assessed
WHERE failed_gate IS NULL
UNION ALL BY NAME
SELECT row_id, failed_gate FROM assessed WHERE failed_gate IS NOT NULL
