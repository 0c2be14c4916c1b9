WITH lines AS (
    SELECT line_id, line_text,
        regexp_extract(
            line_text, '^((''(?:[^'']|'''')*'')?,([0-9]{0,18}),([0-9]{0,18}),(''(?:[^'']|'''')*'')?)\z',
            ['whole', 'code', 'product', 'variant', 'flag']
        ) AS f,
        if(f['code'] = '', NULL, replace(f['code'][2:-2], '''''', '''')) AS code,
        CASE
            WHEN f['whole'] = '' THEN 'malformed'
            WHEN f['flag'] IS DISTINCT FROM '''T''' THEN 'skipped'
            WHEN length(code) > 100 THEN 'too_long'
            ELSE 'loaded'
        END AS outcome
    FROM file_lines
    WHERE folder = 'legacy_products'
)
SELECT line_id, outcome, code AS product_code, code AS variant_code,
    try_cast(f['product'] AS BIGINT) AS product_id, try_cast(f['variant'] AS BIGINT) AS variant_id
FROM lines
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM lines WHERE outcome <> 'loaded'
