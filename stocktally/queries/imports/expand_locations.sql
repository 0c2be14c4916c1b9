SELECT location_id, coalesce(owner_company_id, company_id) AS company_id,
    bool_or(owner_company_id IS NULL) AS is_shared
FROM stock_locations LEFT JOIN companies ON owner_company_id IS NULL
WHERE coalesce(owner_company_id, company_id) IS NOT NULL
GROUP BY ALL
