WITH without_lots AS (SELECT * REPLACE (NULL::VARCHAR AS lot_text) FROM raw_counts),
lots AS (SELECT row_id, lot_text AS sent_lot FROM $clean_count_rows),
spelled AS (
    SELECT *,
        NOT lot_controlled AND EXISTS (
            FROM product_variants v
            WHERE v.product_id = r.product_id AND v.variant_id = r.variant_id AND v.lot_flag = 'F'
        ) AS is_free,
        coalesce((
            SELECT if(bool_or(l.lot_id = upper(trim(l.lot_id, E' \t\r\n'))), NULL, min(l.lot_id))
            FROM product_lots l
            WHERE l.product_id = r.product_id AND l.variant_id = r.variant_id AND length(l.lot_id) <= 30
                AND upper(trim(l.lot_id, E' \t\r\n')) = sent_lot
        ), sent_lot) AS lot
    FROM (WITH raw_counts AS (FROM without_lots) FROM $gated_rows) r JOIN lots USING (row_id)
),
assessed AS (
    SELECT * EXCLUDE (failed_gate, sheet_id, line_no),
        CASE
            WHEN failed_gate <= 4 THEN failed_gate
            WHEN NOT is_free AND length(sent_lot) > 30 THEN 5
            WHEN unit_cost >= 1000000000 THEN 6
        END AS failed_gate
    FROM spelled
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY company_id, location_id, count_date) AS sheet_id,
        row_number() OVER (ORDER BY company_id, location_id, count_date, row_id) AS line_no
    FROM assessed
    WHERE coalesce(failed_gate, 6) = 6
)
SELECT row_id, failed_gate, sheet_id, line_no, company_id, location_id, product_id, variant_id, count_date, quantity,
    try_cast(unit_cost AS DECIMAL(15, 6)) AS unit_cost,
    CASE WHEN lot_controlled THEN coalesce(lot, 'GERAL') WHEN NOT is_free THEN lot END AS lot_id,
    CASE
        WHEN NOT lot_controlled THEN if(is_free AND lot IS NOT NULL, 'drop', NULL)
        WHEN lot IS NULL THEN 'set_default'
        WHEN NOT EXISTS (
            FROM product_lots l WHERE l.product_id = j.product_id AND l.variant_id = j.variant_id AND l.lot_id = lot
        ) THEN 'register'
    END AS lot_action
FROM numbered j
WHERE failed_gate IS NULL
UNION ALL BY NAME
SELECT row_id, failed_gate FROM assessed WHERE failed_gate IS NOT NULL
