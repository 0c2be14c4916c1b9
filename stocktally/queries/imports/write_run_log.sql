SELECT row_id, '20250501000000' AS run_id,
    CASE failed_gate
        WHEN 1 THEN 'Data validator 1'
        WHEN 2 THEN 'Data validador 2'
        WHEN 3 THEN r.key_mode || ' Data validator'
        WHEN 4 THEN 'Filter produto'
        WHEN 5 THEN 'Filter controla lote'
        ELSE 'Table output'
    END AS step_name,
    if(failed_gate IS NULL, 'Success', 'Error') AS status,
    error_description,
    f.* EXCLUDE (row_id),
    if(failed_gate <= 1, NULL, company_id::VARCHAR) AS company_id,
    if(failed_gate <= 1, NULL, location_id::VARCHAR) AS location_id,
    if(failed_gate <= 4, NULL, product_id::VARCHAR) AS product_id,
    if(failed_gate <= 4, NULL, variant_id::VARCHAR) AS variant_id,
    if(failed_gate <= 4, NULL, note) AS note,
    sheet_id::VARCHAR AS sheet_id,
    line_no::VARCHAR AS line_no
FROM $gated_rows r JOIN $logged_fields f USING (row_id)
