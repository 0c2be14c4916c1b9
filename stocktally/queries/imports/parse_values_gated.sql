WITH numbers AS (
    SELECT row_id, quantity_text, cost_text,
        '0' || regexp_replace(coalesce(quantity_text, ''), '[^0-9.-]', '', 'g') AS q,
        '0' || regexp_replace(coalesce(cost_text, ''), '[^0-9.-]', '', 'g') AS c,
        left(regexp_replace(date_text, '[^0-9-]', '', 'g'), 10) AS d
    FROM raw_counts
)
SELECT row_id,
    try_cast('0' || ltrim(regexp_extract(q, '^[0-9]+(\.[0-9]{1,3})?'), '0') AS DECIMAL(12, 3)) AS quantity,
    try_cast('0' || ltrim(regexp_extract(c, '^[0-9]+(\.[0-9]{1,6})?'), '0') AS DECIMAL(15, 6)) AS input_cost,
    coalesce(quantity_text LIKE '%,%' OR cost_text LIKE '%,%', false) AS comma_warning,
    CASE WHEN d SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND d >= '0001' THEN try_cast(d AS DATE) END AS count_date
FROM numbers
