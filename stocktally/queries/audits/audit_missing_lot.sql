FROM $active_variant_counts WHERE lot_flag = 'T' AND lot_id IS NULL
