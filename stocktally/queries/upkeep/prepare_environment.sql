FROM (VALUES
    ('stock_counts', 'emptied', (SELECT count(*) FROM stock_counts), 0, NULL::BIGINT, NULL),
    ('product_crosswalk', 'kept',
        (SELECT count(*) FROM product_crosswalk), (SELECT count(*) FROM product_crosswalk), NULL, NULL),
    ('party_crosswalk', 'created', NULL, 0, NULL, NULL),
    ('advance_id', 'created', NULL, NULL, 1, 1),
    ('payable_id', 'created', NULL, NULL, 1, 1),
    ('receivable_id', 'created', NULL, NULL, 1, 1),
    ('conversion_sheet_id', 'created', NULL, NULL, -1, -1)
) objects (object_name, action, rows_before, rows_after, next_value, increment)
