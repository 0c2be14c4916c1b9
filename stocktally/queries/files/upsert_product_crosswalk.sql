WITH old_entries AS (
    SELECT product_code, variant_code, min([product_id, variant_id]) AS old_ids
    FROM product_crosswalk
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
new_entries AS (
    SELECT product_code, variant_code, arg_max([product_id, variant_id], line_id) AS new_ids
    FROM $load_product_crosswalk
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT product_code, variant_code,
    coalesce(new_ids, old_ids)[1] AS product_id, coalesce(new_ids, old_ids)[2] AS variant_id,
    CASE WHEN old_ids IS NULL THEN 'inserted' WHEN old_ids <> new_ids THEN 'updated' ELSE 'unchanged' END AS action
FROM old_entries FULL JOIN new_entries USING (product_code, variant_code)
