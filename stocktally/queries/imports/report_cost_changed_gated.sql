SELECT f.* EXCLUDE (row_id), try_cast(unit_cost AS DECIMAL(15, 6)) AS new_cost, note
FROM $gated_rows JOIN $logged_fields f USING (row_id)
WHERE failed_gate IS NULL AND input_cost = 0
