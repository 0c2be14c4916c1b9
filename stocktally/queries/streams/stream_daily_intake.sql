SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day,
    if(c.key_mode IN ('CPD', 'CPE', 'CBA', 'CCO'), c.key_mode, 'OTHER') AS key_mode,
    count(*) AS row_count,
    count(*) FILTER (comma_warning) AS comma_rows,
    count(*) FILTER (count_date IS NULL) AS invalid_date_rows,
    count(*) FILTER ((received_at AT TIME ZONE 'UTC')::DATE - count_date > 7) AS late_rows
FROM raw_counts JOIN $clean_count_rows c USING (row_id) JOIN $parse_values_gated USING (row_id)
GROUP BY 1, 2
