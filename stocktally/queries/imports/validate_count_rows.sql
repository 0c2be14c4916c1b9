SELECT row_id, failed_gate, error_description FROM $validated_rows
