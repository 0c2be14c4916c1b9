WITH counted AS (
    SELECT if(failed_gate IS NULL, 'Success', 'Error') AS status, count(*) AS row_count
    FROM $gated_rows
    GROUP BY ALL
)
SELECT *, (SELECT string_agg(status || ' ' || row_count, '   /   ' ORDER BY status) FROM counted) AS summary
FROM counted
