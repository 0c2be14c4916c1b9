WITH offered AS (
    SELECT false AS imported, * FROM stock_counts
    UNION ALL BY NAME
    SELECT true AS imported,
        * REPLACE (sheet_id + (SELECT coalesce(max(sheet_id), 0) + 100 FROM stock_counts) AS sheet_id)
    FROM $import_gated
    WHERE failed_gate IS NULL
),
judged AS (
    SELECT *, nullif(concat_ws(',',
        if(length(lot_id) > 30, 'lot_id', NULL),
        if(abs(quantity) >= 10000, 'quantity', NULL),
        if(unit_cost IS NULL, 'unit_cost', NULL),
        if(length(count_description) > 100, 'count_description', NULL)
    ), '') AS violations
    FROM offered
)
SELECT violations, sheet_id, line_no, company_id, location_id, product_id, variant_id, lot_id,
    if(imported AND violations IS NULL, 'F', processed_flag) AS processed_flag,
    count_date, quantity, unit_cost, count_description,
    if(imported AND violations IS NULL, 2, user_id) AS user_id
FROM judged
