SELECT company_id, location_id, product_id, variant_id, count_date, count(*) AS row_count,
    sum(quantity)::DECIMAL(22, 3) AS quantity
FROM $latest_count_rows
GROUP BY ALL
