WITH stock_counts AS (SELECT *, NULL::VARCHAR AS lot_id FROM $import_accumulating WHERE errors IS NULL)
SELECT audit, company_id, location_id, count(*) AS findings, count(DISTINCT variant_id) AS variants
FROM $audit_suite
GROUP BY ALL
