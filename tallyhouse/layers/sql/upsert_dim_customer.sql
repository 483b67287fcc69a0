SELECT *, false AS is_new FROM prior_customers
UNION ALL
SELECT (SELECT ifnull(max(customer_key), 0) FROM prior_customers) + rank() OVER (ORDER BY id), id, true
FROM (
    SELECT ifnull(upper(customer_id), 'UNKNOWN') AS id FROM trimmed
    EXCEPT SELECT upper(trim(customer_id, ' ')) FROM prior_customers
)
