WITH listings AS (
    SELECT 'product' AS kind, product_key AS key, stock_code AS text FROM prior_products
    UNION ALL SELECT 'customer', customer_key, customer_id FROM prior_customers
    UNION ALL SELECT 'country', country_key, country_name FROM prior_countries
),
moves AS (
    SELECT kind, key, min(key) OVER (PARTITION BY kind, upper(trim(text, ' '))) AS target
    FROM listings
    WHERE trim(text, ' ') <> ''
    QUALIFY key <> target
)
SELECT
    sales_key,
    ifnull(p.target, product_key) AS product_key, ifnull(c.target, customer_key) AS customer_key,
    ifnull(n.target, country_key) AS country_key, transaction_value,
    list_count([p.target, c.target, n.target])::INTEGER AS keys_merged
FROM prior_facts f
LEFT JOIN moves p ON p.kind = 'product' AND p.key = f.product_key
LEFT JOIN moves c ON c.kind = 'customer' AND c.key = f.customer_key
LEFT JOIN moves n ON n.kind = 'country' AND n.key = f.country_key
