WITH held AS (
    SELECT product_id, variant_id, location_id, company_id, max(movement_date) AS old_date, true AS has_balance
    FROM stock_balances
    WHERE COLUMNS('_id') IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT product_id, variant_id, location_id, company_id, max(count_date) AS counted_date
    FROM stock_counts
    GROUP BY ALL
)
SELECT product_id, variant_id, location_id, company_id, greatest(old_date, counted_date) AS movement_date,
    CASE
        WHEN has_balance IS NULL THEN 'inserted'
        WHEN counted_date IS NOT NULL AND (old_date IS NULL OR old_date < counted_date) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM held FULL JOIN counted USING (product_id, variant_id, location_id, company_id)
