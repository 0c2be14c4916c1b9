WITH numbers AS (
    SELECT row_id,
        try_cast(regexp_replace(company_text, '[^0-9]', '', 'g') AS BIGINT) AS company,
        try_cast(regexp_replace(location_text, '[^0-9]', '', 'g') AS BIGINT) AS place
    FROM $stage_count_rows
)
SELECT DISTINCT row_id, c.company_id, l.location_id
FROM numbers
LEFT JOIN companies c ON c.company_id = company
LEFT JOIN stock_locations l ON l.location_id = place AND coalesce(l.owner_company_id, 0) IN (0, c.company_id)
