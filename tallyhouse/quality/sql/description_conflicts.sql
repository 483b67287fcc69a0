SELECT min(stock_code) AS stock_code, count(DISTINCT content.product_description) AS description_count
FROM kept
GROUP BY content.stock_code
HAVING description_count > 1 AND content.stock_code IS NOT NULL
ORDER BY 2 DESC, content.stock_code
LIMIT 20
