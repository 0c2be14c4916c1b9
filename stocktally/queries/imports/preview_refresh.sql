WITH old_sums AS (
    SELECT company_id, location_id, count_date, product_id, variant_id,
        sum(coalesce(quantity, 0))::DECIMAL(22, 3) AS old_quantity
    FROM stock_counts
    GROUP BY ALL
),
new_sums AS (
    SELECT company_id, location_id, count_date, product_id, variant_id, sum(quantity)::DECIMAL(22, 3) AS new_quantity
    FROM $gated_rows
    WHERE failed_gate IS NULL
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN old_quantity IS NULL THEN 'added'
        WHEN new_quantity IS NULL THEN 'removed'
        WHEN old_quantity = new_quantity THEN 'same'
        ELSE 'changed'
    END AS change
FROM old_sums FULL JOIN new_sums USING (company_id, location_id, count_date, product_id, variant_id)
