WITH messages AS (
    SELECT row_id, failed_gate, unnest(string_split(error_description, ' | ')) AS message FROM $gated_rows
),
files AS (SELECT row_id, file_name, count(*) OVER (PARTITION BY file_name) AS file_rows FROM raw_counts)
SELECT file_name, failed_gate, message, count(*) AS row_count, file_rows, count(*) / file_rows AS share,
    min(row_id) AS first_row_id
FROM messages JOIN files USING (row_id)
GROUP BY file_name, failed_gate, message, file_rows
