WITH first_run AS $import_gated,
drawn AS (SELECT coalesce(max(sheet_id), 0) AS sheets FROM $gated_rows),
failed AS (FROM raw_counts SEMI JOIN (FROM first_run WHERE failed_gate = 4) USING (row_id)),
all_variants AS (FROM product_variants UNION ALL BY NAME FROM $backfill_variants),
all_codes AS (FROM product_crosswalk UNION ALL BY NAME (FROM $load_product_crosswalk WHERE outcome = 'loaded')),
second_run AS (
    -- The import runs again, on the failed rows and with the completed tables standing in for the stored ones.
    WITH raw_counts AS (FROM failed), product_variants AS (FROM all_variants), product_crosswalk AS (FROM all_codes)
    FROM $import_gated
)
SELECT row_id, 1 AS run_no, * EXCLUDE (row_id) FROM first_run WHERE failed_gate IS DISTINCT FROM 4
UNION ALL
SELECT row_id, 2, * EXCLUDE (row_id) REPLACE (sheet_id + (FROM drawn) AS sheet_id) FROM second_run
