SELECT DISTINCT
    staging_id, invoice_no, strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key,
    (
        SELECT min(product_key) FROM prior_products p WHERE upper(trim(p.stock_code, ' ')) = upper(line.stock_code)
    ) AS product_key,
    (
        SELECT min(customer_key) FROM prior_customers c
        WHERE upper(trim(c.customer_id, ' ')) = ifnull(upper(line.customer_id), 'UNKNOWN')
    ) AS customer_key,
    (
        SELECT min(country_key) FROM prior_countries
        WHERE upper(trim(country_name, ' ')) = ifnull(upper(line.country), 'UNKNOWN')
    ) AS country_key,
    quantity, unit_price, (quantity * unit_price::DECIMAL(24, 4))::DECIMAL(28, 4) AS transaction_value
FROM trimmed_incoming line
