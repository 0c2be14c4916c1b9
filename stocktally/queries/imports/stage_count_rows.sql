SELECT row_id, '20250501000000' AS run_id,
    CASE
        WHEN COLUMNS(* EXCLUDE (row_id, file_name, received_at)) NOT IN (
            '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (row_id, file_name, received_at))
        ELSE ''
    END
FROM raw_counts
