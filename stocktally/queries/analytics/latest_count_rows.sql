SELECT *, quantity::DECIMAL(20, 3) * unit_cost AS worth
FROM stock_counts
QUALIFY count_date = max(count_date) OVER (PARTITION BY company_id, location_id, product_id, variant_id)
