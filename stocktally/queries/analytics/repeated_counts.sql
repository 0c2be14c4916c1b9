SELECT company_id, location_id, count_date, product_id, variant_id, lot_id, count(*) AS row_count,
    count(DISTINCT sheet_id) AS sheets, sum(quantity)::DECIMAL(22, 3) AS total_quantity,
    min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM stock_counts
GROUP BY ALL
HAVING count(*) > 1
