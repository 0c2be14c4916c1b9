WITH keys AS (
    SELECT row_id, key_mode, product_code, variant_code,
        try_cast(regexp_extract(product_code, '^[0-9]+\z') AS BIGINT) AS product,
        try_cast(regexp_extract(variant_code, '^[0-9]+\z') AS BIGINT) AS variant,
        try_cast(regexp_extract(external_code, '^[0-9]+\z') AS BIGINT) AS external_id,
        try_cast(regexp_extract(barcode_text, '^[0-9]+\z') AS BIGINT) AS barcode
    FROM $clean_count_rows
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
    FROM keys
    JOIN product_crosswalk USING (product_code, variant_code)
    SEMI JOIN product_variants USING (product_id, variant_id)
    WHERE key_mode = 'CCO'
),
best AS (
    SELECT *, EXISTS (
        FROM product_variants v
        WHERE v.product_id = h.product_id AND v.variant_id = h.variant_id AND v.lot_flag = 'T'
    ) AS lot_controlled
    FROM hits h
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY product_id, variant_id) = 1
)
SELECT row_id, product_id, variant_id, lot_controlled FROM raw_counts LEFT JOIN best USING (row_id)
