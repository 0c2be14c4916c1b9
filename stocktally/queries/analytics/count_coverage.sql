WITH held AS (
    SELECT DISTINCT company_id, location_id, product_id, variant_id, true AS is_stocked
    FROM stock_balances
    WHERE COLUMNS('_id') IS NOT NULL
),
seen AS (
    SELECT company_id, location_id, product_id, variant_id,
        bool_or(count_date >= (SELECT max(count_date) - 89 FROM stock_counts)) AS is_recent
    FROM stock_counts
    GROUP BY company_id, location_id, product_id, variant_id
)
SELECT company_id, location_id, count(is_stocked) AS stocked,
    count(is_stocked) FILTER (is_recent) AS counted,
    count(is_stocked) FILTER (NOT is_recent) AS overdue,
    count(is_stocked) FILTER (is_recent IS NULL) AS never_counted,
    count(*) FILTER (is_recent AND is_stocked IS NULL) AS unstocked
FROM held FULL JOIN seen USING (company_id, location_id, product_id, variant_id)
GROUP BY ALL
