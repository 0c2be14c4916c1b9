WITH earlier AS $product_keys,
all_variants AS (FROM product_variants UNION ALL BY NAME FROM $backfill_variants),
all_codes AS (FROM product_crosswalk UNION ALL BY NAME (FROM $load_product_crosswalk WHERE outcome = 'loaded')),
refreshed AS (
    -- The index is made afresh, with the completed tables standing in for the stored ones.
    WITH product_variants AS (FROM all_variants), product_crosswalk AS (FROM all_codes)
    FROM $product_keys
)
SELECT r.*,
    CASE
        WHEN e.product_id IS NULL THEN 'inserted'
        WHEN e.product_id <> r.product_id OR e.variant_id <> r.variant_id OR e.lot_controlled <> r.lot_controlled
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM refreshed r LEFT JOIN earlier e USING (key_mode, key1, key2)
