WITH keys AS (
    SELECT *,
        try_cast(regexp_replace(product_code, '[^0-9]', '', 'g') AS BIGINT) AS product,
        try_cast(regexp_replace(variant_code, '[^0-9]', '', 'g') AS BIGINT) AS variant,
        try_cast(regexp_replace(external_code, '[^0-9]', '', 'g') AS BIGINT) AS external_id,
        try_cast(regexp_replace(barcode_text, '[^0-9]', '', 'g') AS BIGINT) AS barcode
    FROM $stage_count_rows
),
hits AS (
    SELECT row_id, product_id, variant_id
    FROM keys JOIN product_variants ON product_id = product AND variant_id = variant WHERE key_mode = 'CPD'
    UNION ALL
    SELECT row_id, product_id, variant_id FROM keys JOIN product_variants USING (external_id) WHERE key_mode = 'CPE'
    UNION ALL
    SELECT row_id, product_id, variant_id FROM keys JOIN $barcode_index USING (barcode) WHERE key_mode = 'CBA'
    UNION ALL
    SELECT row_id, product_id, variant_id
    FROM keys JOIN product_crosswalk USING (product_code, variant_code)
    WHERE key_mode = 'CCO' AND product_id IS NOT NULL AND variant_id IS NOT NULL
),
best AS (FROM hits QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY product_id, variant_id) = 1)
SELECT row_id, product_id, variant_id,
    'Mapeado via ' || key_mode || ' - ' || CASE
        WHEN key_mode = 'CPD'
            THEN 'IDs diretos - ' || if(product_id IS NULL, 'ERRO: IDs não encontrados', 'Validação OK')
        WHEN product_id IS NULL THEN NULL
        WHEN key_mode = 'CPE' THEN 'Prod: ' || external_code
        WHEN key_mode = 'CBA' THEN 'Cód.Barras: ' || barcode_text
        ELSE 'Prod: ' || product_code || ', Deriv: ' || variant_code
    END AS note
FROM keys LEFT JOIN best USING (row_id)
