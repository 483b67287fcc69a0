WITH existing (kind, member, key) AS (
    SELECT 'product', upper(stock_code), product_key FROM product_members
    UNION ALL SELECT 'customer', upper(customer_id), customer_key FROM customer_members
    UNION ALL SELECT 'country', upper(country_name), country_key FROM country_members
),
unseen (kind, member) AS (
    SELECT
        unnest(['product', 'customer', 'country']),
        unnest([content.stock_code, content.customer_id, content.country])
    FROM inserted
    EXCEPT SELECT kind, member FROM existing
),
members AS (
    SELECT * FROM existing
    UNION ALL
    SELECT
        *, (SELECT max(key) FROM existing WHERE kind = unseen.kind) + rank() OVER (PARTITION BY kind ORDER BY member)
    FROM unseen
    WHERE member IS NOT NULL
)
SELECT
    staging_id AS source_staging_id, strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key,
    p.key AS product_key, c.key AS customer_key, n.key AS country_key, p.member AS stock_code,
    transaction_status, net::DECIMAL(18, 4) AS net_revenue
FROM inserted
JOIN members p ON p.kind = 'product' AND p.member = ifnull(content.stock_code, 'UNKNOWN')
JOIN members c ON c.kind = 'customer' AND c.member = ifnull(content.customer_id, 'UNKNOWN')
JOIN members n ON n.kind = 'country' AND n.member = ifnull(content.country, 'UNKNOWN')
WHERE invoice_date IS NOT NULL
