SELECT if(errors IS NULL, 'cost_changed', 'not_imported') AS report, product_code, variant_code, external_code,
    description, date_text, company_text, location_text, lot_text, quantity_text, cost_text,
    coalesce(error_description, errors, note) AS note
FROM $accumulating_rows
WHERE errors IS NOT NULL OR note IS NOT NULL
