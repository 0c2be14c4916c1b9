WITH lines AS (
    SELECT line_id, line_text,
        regexp_extract(
            line_text, '^((''(?:[^'']|'''')*'')?,([0-9]{0,18}),(''(?:[^'']|'''')*'')?)\z',
            ['whole', 'code', 'party', 'flag']
        ) AS f,
        if(f['code'] = '', NULL, replace(f['code'][2:-2], '''''', '''')) AS code,
        CASE
            WHEN f['whole'] = '' THEN 'malformed'
            WHEN coalesce(f['flag'], '') NOT IN ('''T''', '''J''', '''D''') THEN 'skipped'
            WHEN length(code) > 100 THEN 'too_long'
            ELSE 'loaded'
        END AS outcome
    FROM file_lines
    WHERE folder = 'legacy_parties'
)
SELECT line_id, outcome, code AS party_code, try_cast(f['party'] AS BIGINT) AS party_id
FROM lines
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM lines WHERE outcome <> 'loaded'
