SELECT
    code AS stock_code, count(DISTINCT staging_id) AS line_count, min(imported_at) AS first_imported_at,
    first(description ORDER BY imported_at, staging_id) AS first_description
FROM (SELECT *, upper(trim(stock_code, ' ')) AS code FROM incoming_lines)
ANTI JOIN prior_products listed ON code = upper(trim(listed.stock_code, ' '))
WHERE code <> ''
GROUP BY code
