WITH sent AS (
    SELECT text, regexp_replace(regexp_replace(text, '[^0-9]+\z', ''), '^[^0-9.,-]+', '') AS number
    FROM (SELECT quantity_text AS text FROM raw_counts UNION SELECT cost_text FROM raw_counts)
),
spelled AS (
    -- What cannot be read becomes a number too large for the count table, which fails the same gate.
    SELECT text, CASE
        WHEN number LIKE '-%' THEN '0'
        WHEN number SIMILAR TO '[1-9][0-9]{0,2}\.[0-9]{3}' THEN '1000000000'
        WHEN number SIMILAR TO '[0-9]*(\.[0-9]+)?' THEN number
        WHEN number SIMILAR TO '([0-9]*|[1-9][0-9]{0,2}(\.[0-9]{3})+)(,[0-9]+)?'
            THEN replace(replace(number, '.', ''), ',', '.')
        ELSE '1000000000'
    END AS plain
    FROM sent
),
rewritten AS (
    SELECT r.* REPLACE (q.plain AS quantity_text, c.plain AS cost_text)
    FROM raw_counts r LEFT JOIN spelled q ON q.text = r.quantity_text LEFT JOIN spelled c ON c.text = r.cost_text
)
FROM (WITH raw_counts AS (FROM rewritten) FROM $import_gated)
