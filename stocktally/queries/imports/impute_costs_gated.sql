SELECT row_id, unit_cost, cost_source, note FROM $gated_rows WHERE failed_gate IS NULL OR failed_gate > 4
