SELECT *, 1::DECIMAL(15, 6) AS replacement_cost, 1::DECIMAL(15, 7) AS managerial_cost,
    1::DECIMAL(18, 7) AS invoice_cost, 1::DECIMAL(31, 7) AS last_purchase_cost
FROM (
    SELECT product_id, variant_id, unnest((SELECT list(company_id) FROM companies)) AS company_id
    FROM product_variants
    EXCEPT
    SELECT product_id, variant_id, company_id FROM price_policies
)
