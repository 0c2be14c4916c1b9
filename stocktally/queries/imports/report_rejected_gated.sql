SELECT f.* EXCLUDE (row_id), error_description
FROM $gated_rows JOIN $logged_fields f USING (row_id)
WHERE failed_gate IS NOT NULL
