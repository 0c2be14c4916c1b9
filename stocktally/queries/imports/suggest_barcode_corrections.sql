WITH unknown AS (
    SELECT barcode_text AS sent_barcode, count(*) AS row_count
    FROM $gated_rows
    WHERE failed_gate = 4 AND key_mode = 'CBA'
    GROUP BY barcode_text
),
lengths AS (SELECT *, (length(sent_barcode) + unnest([-1, 0, 1]))::INT AS digits FROM unknown),
meant AS (
    -- A registered barcode may have been meant with any number of leading zeros.
    SELECT *, lpad(barcode::VARCHAR, digits, '0') AS text
    FROM lengths JOIN $barcode_index ON length(barcode::VARCHAR) <= digits
    WHERE barcode >= 0
)
SELECT sent_barcode, row_count, barcode, product_id, variant_id,
    ['wrong_digit', 'swapped_digits', 'missing_digit', 'extra_digit'][min(CASE
        WHEN digits > length(sent_barcode) THEN 3
        WHEN digits < length(sent_barcode) THEN 4
        ELSE levenshtein(sent_barcode, text)
    END)] AS slip
FROM meant
WHERE damerau_levenshtein(sent_barcode, text) = 1
GROUP BY sent_barcode, row_count, barcode, product_id, variant_id
