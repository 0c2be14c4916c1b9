SELECT company_id, location_id, sheet_id, line_no, product_id, variant_id, lot_id, processed_flag, count_date,
    quantity, unit_cost, count_description, user_id
FROM stock_counts
