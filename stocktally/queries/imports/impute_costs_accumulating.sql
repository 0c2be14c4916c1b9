SELECT row_id, unit_cost, cost_source, note FROM $accumulating_rows WHERE cost_state <> 'invalid'
