WITH waiting AS (
    (SELECT product_code, variant_code FROM product_crosswalk
     UNION
     SELECT product_code, variant_code FROM raw_counts WHERE key_mode = 'CCO')
    EXCEPT
    SELECT product_code, variant_code FROM product_crosswalk WHERE product_id IS NOT NULL AND variant_id IS NOT NULL
)
SELECT *,
    row_number() OVER w + (SELECT coalesce(max(variant_id), 0) FROM product_variants) AS new_variant_id,
    -row_number() OVER w AS provisional_id
FROM waiting
WHERE product_code IS NOT NULL AND variant_code IS NOT NULL
WINDOW w AS (ORDER BY product_code, variant_code)
