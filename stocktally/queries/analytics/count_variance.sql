WITH days AS (
    SELECT company_id, location_id, product_id, variant_id, count_date, sum(quantity)::DECIMAL(22, 3) AS quantity
    FROM stock_counts
    WHERE quantity IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(count_date) OVER w AS previous_date, lag(quantity) OVER w AS previous_quantity,
    quantity - previous_quantity AS change, (count_date - previous_date)::INT AS days_between
FROM days
WINDOW w AS (PARTITION BY company_id, location_id, product_id, variant_id ORDER BY count_date)
