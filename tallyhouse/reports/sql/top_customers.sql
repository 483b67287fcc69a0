SELECT member_customer AS customer_id, sum(net)::DECIMAL(18, 2) AS net_revenue
FROM keyed
GROUP BY member_customer
ORDER BY 2 DESC NULLS LAST, upper(member_customer)
LIMIT 10
