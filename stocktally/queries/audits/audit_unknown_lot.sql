FROM $active_variant_counts ANTI JOIN product_lots USING (variant_id, lot_id) WHERE lot_id IS NOT NULL
