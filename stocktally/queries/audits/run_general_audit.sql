WITH expected AS (
    SELECT 'stock' AS area,
        unnest(['inactive_product', 'missing_cost', 'unknown_lot', 'missing_lot', 'unexpected_lot']) AS audit
    UNION ALL
    SELECT 'prices', unnest([
        'unknown_variant', 'unknown_company', 'missing_policy', 'missing_price', 'unset_cost', 'unset_price',
        'negative_cost', 'negative_price', 'conflicting_costs', 'conflicting_prices', 'oversized_cost', 'below_cost',
        'far_above_cost'
    ])
    UNION ALL
    SELECT 'suppliers', unnest([
        'incomplete_link', 'repeated_link', 'unknown_product', 'unknown_supplier', 'inactive_product',
        'inactive_supplier', 'no_supplier', 'no_active_supplier'
    ])
),
all_findings AS (
    SELECT 'stock' AS area, audit, product_id FROM $audit_suite
    UNION ALL SELECT 'prices', audit, product_id FROM $audit_prices_and_costs
    UNION ALL SELECT 'suppliers', audit, product_id FROM $audit_product_suppliers
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area, audit ORDER BY product_id NULLS FIRST) AS place,
        count(*) OVER (PARTITION BY area, audit) AS total
    FROM all_findings
),
files AS (
    SELECT area, audit, total, (place - 1) // 4000 + 1 AS number, list(product_id ORDER BY place) AS ids
    FROM ranked
    GROUP BY ALL
)
SELECT area, audit, coalesce(number, 0) AS part_no, coalesce(len(ids), 0) AS row_count, coalesce(total, 0) AS findings,
    ids[1] AS first_product_id, ids[-1] AS last_product_id,
    printf('%s_%s_20250501000000_%05d.csv', area, audit, number) AS file_name
FROM expected LEFT JOIN files USING (area, audit)
