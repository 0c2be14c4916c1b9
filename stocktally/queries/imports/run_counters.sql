SELECT count(*) AS total_rows,
    count(product_id) FILTER (key_mode = 'CPD') AS mapped_cpd,
    count(product_id) FILTER (key_mode = 'CPE') AS mapped_cpe,
    count(product_id) FILTER (key_mode = 'CBA') AS mapped_cba,
    count(product_id) FILTER (key_mode = 'CCO') AS mapped_cco,
    count(*) - count(count_date) AS invalid_dates
FROM $accumulating_rows
