WITH lines AS (SELECT *, row_number() OVER () AS line FROM stock_counts),
found AS (
    -- With every line on a sheet of its own, the findings tell which lines meet which rule.
    WITH stock_counts AS (SELECT * REPLACE (line AS sheet_id) FROM lines)
    SELECT DISTINCT audit, sheet_id AS line FROM $audit_suite
)
SELECT sheet_id, count(DISTINCT line) AS row_count,
    count(*) FILTER (audit = 'inactive_product') AS inactive_product,
    count(*) FILTER (audit = 'missing_cost') AS missing_cost,
    count(*) FILTER (audit = 'unknown_lot') AS unknown_lot,
    count(*) FILTER (audit = 'missing_lot') AS missing_lot,
    count(*) FILTER (audit = 'unexpected_lot') AS unexpected_lot
FROM lines LEFT JOIN found USING (line)
GROUP BY sheet_id
