WITH worths AS (
    SELECT company_id, product_id, variant_id, sum(worth) AS stock_value
    FROM $latest_count_rows
    GROUP BY ALL
    HAVING stock_value > 0
),
ranked AS (
    SELECT *, row_number() OVER w AS value_rank, sum(stock_value) OVER w AS held,
        sum(stock_value) OVER (PARTITION BY company_id) AS total
    FROM worths
    WINDOW w AS (PARTITION BY company_id ORDER BY stock_value DESC, product_id, variant_id)
)
SELECT * EXCLUDE (held, total),
    CASE
        WHEN 5 * (held - stock_value) < 4 * total THEN 'A'
        WHEN 20 * (held - stock_value) < 19 * total THEN 'B'
        ELSE 'C'
    END AS abc_class,
    held::DOUBLE / total::DOUBLE AS cumulative_share
FROM ranked
