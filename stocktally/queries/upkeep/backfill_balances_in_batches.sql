WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY product_id, variant_id, location_id, company_id) AS n,
        count(*) OVER () AS total
    FROM $backfill_balances
)
SELECT (n - 1) // 50000 + 1 AS batch_no, count(*) AS rows_added, min(total - n) AS rows_left,
    arg_max(product_id, n) AS product_id, arg_max(variant_id, n) AS variant_id,
    arg_max(location_id, n) AS location_id, arg_max(company_id, n) AS company_id
FROM numbered
GROUP BY batch_no
