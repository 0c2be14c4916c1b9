WITH assessed AS $accumulating_rows
SELECT row_id, errors, line_no, 1::BIGINT AS sheet_id, company_id, location_id, product_id, variant_id,
    count_date, quantity, unit_cost::DECIMAL(15, 6) AS unit_cost
FROM assessed
WHERE errors IS NULL
UNION ALL BY NAME
SELECT row_id, errors, line_no FROM assessed WHERE errors IS NOT NULL
