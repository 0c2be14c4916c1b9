SELECT row_id, left(COLUMNS(* EXCLUDE (row_id)), 100) FROM $clean_count_rows
