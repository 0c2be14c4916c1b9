SELECT sheet_id, count(*) AS row_count, min(line_no) AS first_line, max(line_no) AS last_line,
    max(line_no) - min(line_no) + 1 - count(DISTINCT line_no) AS missing_lines,
    greatest(max(gap), 0) AS longest_gap,
    count(*) - count(DISTINCT line_no) AS repeated_lines,
    count(DISTINCT (company_id, location_id, count_date)) AS site_days
FROM (SELECT *, line_no - lag(line_no) OVER (PARTITION BY sheet_id ORDER BY line_no) - 1 AS gap FROM stock_counts)
GROUP BY sheet_id
