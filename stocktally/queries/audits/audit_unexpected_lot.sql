FROM $active_variant_counts WHERE lot_flag = 'F' AND lot_id IS NOT NULL
