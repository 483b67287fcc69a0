-- The customer dimension.
SELECT 1 + rank() OVER (ORDER BY content.customer_id) AS customer_key, min(customer_id) AS customer_id
FROM kept
WHERE content.customer_id <> 'UNKNOWN'
GROUP BY content.customer_id
UNION ALL SELECT 1, 'UNKNOWN'
