WITH policies AS (
    SELECT product_id, variant_id, company_id, count(*) AS cost_versions,
        bool_or(least(managerial_cost, last_purchase_cost, invoice_cost, replacement_cost) < 0) AS negative_cost
    FROM (SELECT DISTINCT * FROM price_policies)
    GROUP BY ALL
),
prices AS (
    SELECT product_id, variant_id, company_id, count(*) AS price_versions, max(selling_price) AS selling_price,
        bool_or(selling_price < 0) AS negative_price
    FROM (SELECT DISTINCT * FROM selling_prices)
    GROUP BY product_id, variant_id, company_id
),
audited AS (
    SELECT product_id, variant_id, company_id FROM policies
    UNION SELECT product_id, variant_id, company_id FROM prices
    UNION SELECT product_id, variant_id, unnest((SELECT list(company_id) FROM companies))
    FROM product_variants WHERE inactive_flag = 'F'
),
found AS (
    SELECT *, unnest([
        if(EXISTS (FROM product_variants v WHERE v.product_id = a.product_id AND v.variant_id = a.variant_id),
            NULL, 'unknown_variant'),
        if(company_id IN (SELECT company_id FROM companies), NULL, 'unknown_company'),
        if(cost_versions IS NULL, 'missing_policy', NULL),
        if(cost_versions > 0 AND price_versions IS NULL, 'missing_price', NULL),
        if(managerial_first = 0, 'unset_cost', NULL),
        if(price_versions > 0 AND (selling_price > 0) IS NOT TRUE, 'unset_price', NULL),
        if(negative_cost, 'negative_cost', NULL),
        if(negative_price, 'negative_price', NULL),
        if(cost_versions > 1, 'conflicting_costs', NULL),
        if(price_versions > 1, 'conflicting_prices', NULL),
        if(managerial_first >= 1000000000, 'oversized_cost', NULL),
        if(selling_price > 0 AND selling_price < managerial_first, 'below_cost', NULL),
        if(managerial_first > 0 AND selling_price >= 5 * managerial_first, 'far_above_cost', NULL)
    ]) AS audit
    FROM audited a
    LEFT JOIN policies USING (product_id, variant_id, company_id)
    LEFT JOIN prices USING (product_id, variant_id, company_id)
    LEFT JOIN $catalog_costs USING (product_id, variant_id, company_id)
)
SELECT audit, product_id, variant_id, company_id, managerial_first AS catalog_cost, selling_price
FROM found
WHERE audit IS NOT NULL
