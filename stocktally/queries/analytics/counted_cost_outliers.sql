SELECT sheet_id, line_no, company_id, product_id, variant_id, unit_cost, managerial_first AS catalog_cost,
    if(unit_cost > catalog_cost, 'high', 'low') AS direction, unit_cost::DOUBLE / catalog_cost::DOUBLE AS ratio
FROM stock_counts JOIN $catalog_costs USING (product_id, variant_id, company_id)
WHERE least(unit_cost, catalog_cost) > 0 AND greatest(unit_cost, catalog_cost) >= 5 * least(unit_cost, catalog_cost)
