WITH flags AS (SELECT product_id, variant_id, list(lot_flag) AS flags FROM product_variants GROUP BY ALL)
SELECT sheet_id, line_no, product_id, variant_id,
    CASE
        WHEN NOT list_contains(flags, 'T') THEN if(list_contains(flags, 'F') AND lot_id IS NOT NULL, 'drop', NULL)
        WHEN lot_id IS NULL THEN 'set_default'
        WHEN NOT registered THEN 'register'
    END AS action,
    lot_id AS old_lot_id,
    CASE action WHEN 'set_default' THEN 'GERAL' WHEN 'register' THEN lot_id END AS new_lot_id
FROM (
    SELECT *, EXISTS (
        FROM product_lots l WHERE l.product_id = c.product_id AND l.variant_id = c.variant_id AND l.lot_id = c.lot_id
    ) AS registered
    FROM stock_counts c
)
JOIN flags USING (product_id, variant_id)
WHERE action IS NOT NULL
