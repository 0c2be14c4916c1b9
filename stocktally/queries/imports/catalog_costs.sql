SELECT product_id, variant_id, company_id,
    max(CASE
        WHEN managerial_cost > 0 THEN managerial_cost
        WHEN last_purchase_cost > 0 THEN last_purchase_cost
        WHEN invoice_cost > 0 THEN invoice_cost
        ELSE greatest(replacement_cost, 0)
    END)::DECIMAL(31, 7) AS managerial_first,
    max(CASE
        WHEN invoice_cost > 0 THEN invoice_cost
        WHEN last_purchase_cost > 0 THEN last_purchase_cost
        WHEN replacement_cost > 0 THEN replacement_cost
        ELSE greatest(managerial_cost, 0)
    END)::DECIMAL(31, 7) AS invoice_first
FROM price_policies
GROUP BY ALL
