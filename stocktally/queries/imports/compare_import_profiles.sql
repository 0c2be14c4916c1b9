SELECT row_id,
    CASE
        WHEN errors IS NOT NULL THEN 'gated_only'
        WHEN failed_gate IS NOT NULL THEN 'accumulating_only'
        ELSE concat_ws(',',
            if(g.product_id <> a.product_id, 'product_id', NULL),
            if(g.variant_id <> a.variant_id, 'variant_id', NULL),
            if(g.quantity <> a.quantity, 'quantity', NULL),
            if(g.unit_cost IS DISTINCT FROM a.unit_cost, 'unit_cost', NULL))
    END AS difference,
    g.quantity AS gated_quantity, a.quantity AS accumulating_quantity,
    g.unit_cost AS gated_cost, a.unit_cost AS accumulating_cost
FROM $import_gated g JOIN $import_accumulating a USING (row_id)
WHERE (errors IS NULL OR failed_gate IS NULL) AND difference <> ''
