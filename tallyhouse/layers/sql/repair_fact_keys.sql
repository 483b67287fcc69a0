SELECT
    sales_key,
    ifnull(p.product_key, 1) AS product_key, ifnull(c.customer_key, 1) AS customer_key,
    ifnull(n.country_key, 1) AS country_key, transaction_value,
    (3 - list_count([p.product_key, c.customer_key, n.country_key]))::INTEGER AS keys_repaired
FROM prior_facts f
LEFT JOIN prior_products p ON p.product_key = f.product_key
LEFT JOIN prior_customers c ON c.customer_key = f.customer_key
LEFT JOIN prior_countries n ON n.country_key = f.country_key
