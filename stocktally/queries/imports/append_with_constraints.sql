SELECT row_id, refused = '' AS appended, nullif(refused, '') AS violations
FROM (
    SELECT row_id, concat_ws(',',
        if(location_id IS NULL, 'location_id', NULL),
        if(company_id IS NULL, 'company_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(variant_id IS NULL, 'variant_id', NULL),
        if(count_date IS NULL, 'count_date', NULL),
        if(length(lot_text) > 30, 'lot_id', NULL),
        if(quantity_state = 'too_large', 'quantity', NULL),
        if(cost_state = 'too_large', 'unit_cost', NULL),
        if(length(description) > 300, 'count_description', NULL)
    ) AS refused
    FROM $accumulating_rows
)
