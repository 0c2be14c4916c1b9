WITH dated AS (
    SELECT *, processed_flag = 'F' AS is_open,
        quantity IS NOT NULL AND NOT is_open
            AND count_date = max(count_date) FILTER (quantity IS NOT NULL AND processed_flag = 'T') OVER w AS was_stock,
        quantity IS NOT NULL AND count_date = max(count_date) FILTER (quantity IS NOT NULL) OVER w AS is_stock
    FROM stock_counts
    WHERE processed_flag IN ('F', 'T')
    WINDOW w AS (PARTITION BY company_id, location_id, product_id, variant_id)
),
changes AS (
    SELECT company_id, location_id, product_id, variant_id,
        if(bool_or(is_stock AND is_open), 'posted', 'no_effect') AS outcome,
        max(count_date) FILTER (is_stock) AS stock_date,
        coalesce(sum(quantity) FILTER (was_stock), 0)::DECIMAL(22, 3) AS quantity_before,
        coalesce(sum(quantity) FILTER (is_stock), 0)::DECIMAL(22, 3) AS quantity_after,
        coalesce(sum(quantity::DECIMAL(22, 3) * unit_cost) FILTER (was_stock), 0)::DECIMAL(38, 9) AS value_before,
        coalesce(sum(quantity::DECIMAL(22, 3) * unit_cost) FILTER (is_stock), 0)::DECIMAL(38, 9) AS value_after
    FROM dated
    GROUP BY company_id, location_id, product_id, variant_id
    HAVING bool_or(is_open)
),
inactive AS (SELECT variant_id FROM product_variants WHERE inactive_flag = 'T')
FROM changes ANTI JOIN inactive USING (variant_id)
UNION ALL BY NAME
SELECT company_id, location_id, product_id, variant_id, 'inactive' AS outcome
FROM changes SEMI JOIN inactive USING (variant_id)
