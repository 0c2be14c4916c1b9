WITH files AS (
    SELECT file_name, count(*) AS row_count, min(received_at) AS first_at,
        list_sort(list([*COLUMNS(* EXCLUDE (row_id, file_name, received_at))])) AS content
    FROM raw_counts
    GROUP BY file_name
)
SELECT file_name, row_count, first(file_name) OVER (PARTITION BY content ORDER BY first_at, file_name) AS original_file,
    original_file <> file_name AS is_resent
FROM files
