SELECT
    row_number() OVER (ORDER BY company_id, location_id, count_date, sheet_id, line_no, product_id, variant_id)
        AS new_line_no,
    dense_rank() OVER (ORDER BY company_id, location_id, count_date) + max(sheet_id) OVER () AS new_sheet_id,
    count(*) OVER (PARTITION BY company_id, location_id, count_date) AS sheet_rows,
    company_id, location_id, count_date, sheet_id, line_no, product_id, variant_id
FROM stock_counts
