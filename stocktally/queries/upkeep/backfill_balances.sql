WITH wanted AS (
    SELECT product_id, variant_id, unnest((SELECT list([location_id, company_id]) FROM $expand_locations)) AS site
    FROM product_variants
)
SELECT *, DATE '2025-05-01' AS movement_date
FROM (
    SELECT product_id, variant_id, site[1] AS location_id, site[2] AS company_id FROM wanted
    EXCEPT
    SELECT product_id, variant_id, location_id, company_id FROM stock_balances
)
