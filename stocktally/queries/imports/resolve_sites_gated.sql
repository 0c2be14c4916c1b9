SELECT row_id, company_id, location_id FROM $validated_rows
