WITH new_products AS (SELECT range AS product_id FROM range(1, 1001) EXCEPT SELECT product_id FROM products),
new_companies AS (SELECT range AS company_id FROM range(1, 5) EXCEPT SELECT company_id FROM companies),
new_locations AS (SELECT range AS location_id FROM range(1, 5) EXCEPT SELECT location_id FROM stock_locations),
new_variants AS (
    SELECT product_id, product_id AS variant_id
    FROM ((SELECT product_id FROM products UNION FROM new_products) EXCEPT SELECT product_id FROM product_variants)
),
new_policies AS (
    SELECT *, unnest((SELECT list(company_id) FROM (SELECT company_id FROM companies UNION FROM new_companies)))
        AS company_id
    FROM (SELECT product_id, variant_id FROM product_variants UNION FROM new_variants)
    EXCEPT
    SELECT product_id, variant_id, company_id FROM price_policies
)
SELECT 'price_policies' AS table_name, * FROM new_policies
UNION ALL BY NAME SELECT 'stock_locations' AS table_name, * FROM new_locations
UNION ALL BY NAME SELECT 'product_variants' AS table_name, * FROM new_variants
UNION ALL BY NAME SELECT 'companies' AS table_name, * FROM new_companies
UNION ALL BY NAME SELECT 'products' AS table_name, * FROM new_products
