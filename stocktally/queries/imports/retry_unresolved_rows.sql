WITH failed AS (SELECT row_id FROM $gated_rows WHERE failed_gate = 4),
all_variants AS (FROM product_variants UNION ALL BY NAME FROM $backfill_variants),
all_codes AS (FROM product_crosswalk UNION ALL BY NAME (FROM $load_product_crosswalk WHERE outcome = 'loaded')),
retried AS (
    -- The lookup runs again, with the completed tables standing in for the stored ones.
    WITH product_variants AS (FROM all_variants), product_crosswalk AS (FROM all_codes)
    FROM $resolve_products_gated
)
SELECT row_id,
    CASE WHEN product_id IS NULL THEN 'still_unknown' WHEN lot_controlled THEN 'lot_controlled' ELSE 'recovered' END
        AS outcome,
    product_id, variant_id
FROM failed JOIN retried USING (row_id)
