SELECT row_id,
    nullif(nullif(upper(trim(COLUMNS(* EXCLUDE (row_id, file_name, received_at)), E' \t\r\n')), ''), 'NULL')
FROM raw_counts
