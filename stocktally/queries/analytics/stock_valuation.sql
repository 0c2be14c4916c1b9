SELECT CASE WHEN company_id IS NULL THEN 'total' WHEN location_id IS NULL THEN 'company' ELSE 'location' END AS level,
    company_id, location_id, count(*) AS row_count, count(*) - count(worth) AS unvalued_rows,
    coalesce(sum(worth), 0) AS stock_value
FROM $latest_count_rows
GROUP BY ROLLUP (company_id, location_id)
HAVING count(*) > 0
