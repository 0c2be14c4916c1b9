WITH staged AS $stage_count_rows,
texts AS (
    SELECT row_id, 3 AS decimals, replace(trim(quantity_text, ' '), ',', '.') AS t FROM staged
    UNION ALL
    SELECT row_id, 2, replace(trim(cost_text, ' '), ',', '.') FROM staged
),
parts AS (
    SELECT *, unnest(regexp_extract(
        t, '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,2}))?\z', ['sign', 'whole', 'fraction', 'exponent']
    ))
    FROM texts
),
shifted AS (
    -- With a hundred zeros on each side, the point can move by any exponent.
    SELECT *, repeat('0', 100) || whole || fraction || repeat('0', 103) AS padded,
        100 + length(whole) + coalesce(try_cast(exponent AS INT), 0) AS point,
        ltrim(left(padded, point), '0') AS units
    FROM parts
),
numbers AS (
    SELECT row_id, decimals,
        CASE
            WHEN t = '' THEN 'blank'
            WHEN whole || fraction = '' THEN 'invalid'
            WHEN length(units) > 9 THEN 'too_large'
            ELSE 'number'
        END AS state,
        if(state = 'number', sign || '0' || units || '.' || substr(padded, point + 1, decimals), NULL) AS amount
    FROM shifted
)
SELECT s.row_id, q.amount::DECIMAL(12, 3) AS quantity, q.state AS quantity_state,
    c.amount::DECIMAL(11, 2) AS input_cost, c.state AS cost_state,
    CASE WHEN date_text SIMILAR TO '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}' AND date_text >= '0001'
        THEN try_cast(replace(date_text, '/', '-') AS DATE)
    END AS count_date
FROM staged s
JOIN numbers q ON q.row_id = s.row_id AND q.decimals = 3
JOIN numbers c ON c.row_id = s.row_id AND c.decimals = 2
