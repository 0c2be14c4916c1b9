WITH fields AS (
    SELECT unnest([
        'key_mode', 'product_code', 'variant_code', 'external_code', 'barcode_text', 'description', 'date_text',
        'company_text', 'location_text', 'lot_text', 'quantity_text', 'cost_text'
    ]) AS field
),
cells AS (
    SELECT field, text, count(*) OVER (PARTITION BY field, text) AS n
    FROM (UNPIVOT raw_counts ON COLUMNS(* EXCLUDE (row_id, file_name, received_at)) INTO NAME field VALUE text)
)
SELECT field, (SELECT count(*) FROM raw_counts) - count(text) AS null_rows,
    count(*) FILTER (trim(text, E' \t') = '') AS blank_rows, count(DISTINCT text) AS distinct_values,
    max(length(text))::INT AS max_length, count(*) FILTER (length(text) > 100) AS long_rows,
    first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_rows
FROM fields LEFT JOIN cells USING (field)
GROUP BY field
