SELECT
    nullif(upper(trim(invoice_no, ' ')), '') AS invoice_no, product_key, quantity, invoice_datetime, unit_price,
    customer_key, country_key, count(*) AS row_count, min(sales_key) AS first_sales_key
FROM prior_facts
GROUP BY ALL
HAVING row_count > 1
