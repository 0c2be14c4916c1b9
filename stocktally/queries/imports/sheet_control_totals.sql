SELECT sheet_id, company_id, location_id, count_date, count(*) AS row_count, min(line_no) AS first_line,
    max(line_no) AS last_line, sum(loaded.quantity)::DECIMAL(22, 3) AS quantity,
    sum(loaded.quantity::DECIMAL(20, 3) * unit_cost) AS stock_value
FROM $import_gated loaded
WHERE failed_gate IS NULL
GROUP BY ALL
