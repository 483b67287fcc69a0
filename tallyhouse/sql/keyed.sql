-- The dated surviving rows with their dimension members.
SELECT
    kept.*, strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key, product_key, customer_key, country_key,
    p.stock_code AS member_code, p.product_description AS member_description,
    c.customer_id AS member_customer, country_name
FROM kept
JOIN product_members p ON upper(p.stock_code) = ifnull(content.stock_code, 'UNKNOWN')
JOIN customer_members c ON upper(c.customer_id) = ifnull(content.customer_id, 'UNKNOWN')
JOIN country_members ON upper(country_name) = ifnull(content.country, 'UNKNOWN')
WHERE invoice_date IS NOT NULL
