WITH links AS (SELECT product_id, supplier_id, count(*) AS link_rows FROM product_suppliers GROUP BY ALL),
goods AS (
    SELECT product_id, min(product_name) AS product_name,
        product_id IN (SELECT product_id FROM product_variants WHERE inactive_flag = 'F') AS product_active,
        product_id IN (SELECT product_id FROM product_variants WHERE inactive_flag = 'T') AS has_inactive_variant
    FROM products
    GROUP BY product_id
),
firms AS (
    SELECT supplier_id, min(supplier_name) AS supplier_name,
        count(*) FILTER (inactive_flag = 'T') > 0 AS supplier_inactive,
        count(*) FILTER (inactive_flag = 'F') > 0 AS has_active_row
    FROM supplier_register
    GROUP BY supplier_id
),
checked AS (FROM links LEFT JOIN goods USING (product_id) LEFT JOIN firms USING (supplier_id)),
found AS (
    SELECT *, unnest([
        if(product_id IS NULL OR supplier_id IS NULL, 'incomplete_link', NULL),
        if(link_rows > 1, 'repeated_link', NULL),
        if(product_id IS NOT NULL AND product_active IS NULL, 'unknown_product', NULL),
        if(supplier_id IS NOT NULL AND supplier_inactive IS NULL, 'unknown_supplier', NULL),
        if(has_inactive_variant AND NOT product_active, 'inactive_product', NULL),
        if(supplier_inactive, 'inactive_supplier', NULL)
    ]) AS audit
    FROM checked
)
SELECT audit, product_id, supplier_id, product_name, supplier_name, link_rows FROM found WHERE audit IS NOT NULL
UNION ALL
SELECT
    if(EXISTS (FROM links l WHERE l.product_id = g.product_id AND l.supplier_id IS NOT NULL),
        'no_active_supplier', 'no_supplier'),
    product_id, NULL, product_name, NULL, (SELECT count(*) FROM product_suppliers l WHERE l.product_id = g.product_id)
FROM goods g
WHERE product_active
    AND NOT EXISTS (FROM checked c WHERE c.product_id = g.product_id AND c.has_active_row AND NOT c.supplier_inactive)
