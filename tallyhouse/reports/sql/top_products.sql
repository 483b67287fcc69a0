SELECT
    product_key, member_code AS stock_code, member_description AS product_description,
    sum(amount)::DECIMAL(18, 2) AS completed_revenue, sum(quantity)::BIGINT AS units_sold
FROM keyed
WHERE transaction_status = 'Completed'
GROUP BY 1, 2, 3
ORDER BY 4 DESC, upper(member_code)
LIMIT 10
