WITH arrivals AS (
    SELECT try_cast(code AS BIGINT) AS company_id, received_at, file_name
    FROM (SELECT *, trim(company_text, E' \t\r\n') AS code FROM raw_counts)
    WHERE code SIMILAR TO '[0-9]{1,18}'
),
paused AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > 86400000000 AS opens
    FROM arrivals
    WINDOW w AS (PARTITION BY company_id ORDER BY received_at)
)
SELECT company_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS row_count,
    count(DISTINCT file_name) AS files
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company_id ORDER BY received_at) AS session FROM paused)
GROUP BY company_id, session
