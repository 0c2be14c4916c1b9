WITH sent AS (
    SELECT row_id, key_mode, quantity,
        CASE key_mode WHEN 'CPE' THEN external_code WHEN 'CBA' THEN barcode_text ELSE product_code END AS code1,
        if(key_mode IN ('CPD', 'CCO'), variant_code, '') AS code2
    FROM $gated_rows
    WHERE failed_gate = 4
),
keys AS (
    SELECT s.key_mode,
        if(s.key_mode = 'CCO', code1, regexp_replace(code1, '^0+(.)', '\1')) AS key1,
        if(s.key_mode = 'CCO', code2, regexp_replace(code2, '^0+(.)', '\1')) AS key2,
        count(*) AS row_count, count(DISTINCT file_name) AS files, sum(quantity)::DECIMAL(22, 3) AS quantity
    FROM sent s JOIN raw_counts USING (row_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY key_mode ORDER BY row_count DESC, key1, key2) AS priority FROM keys
