SELECT row_id, faults[1][2] AS step_name, error_description, len(faults)::INT AS error_count
FROM $accumulating_rows
