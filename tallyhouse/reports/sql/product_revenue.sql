SELECT
    member_code AS stock_code, member_description AS product_description,
    sum(if(transaction_status = 'Completed', quantity, 0))::BIGINT AS units_sold,
    sum(completed_revenue)::DECIMAL(18, 2) AS revenue
FROM keyed
GROUP BY 1, 2
ORDER BY 4 DESC, upper(member_code)
LIMIT 20
