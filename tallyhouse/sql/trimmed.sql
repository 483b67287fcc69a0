-- Staged rows with outer spaces removed and blanks read as null.
SELECT
    staging_id,
    nullif(trim(invoice_no, ' '), '') AS invoice_no,
    nullif(trim(stock_code, ' '), '') AS stock_code,
    nullif(trim(description, ' '), '') AS product_description,
    quantity, invoice_date, unit_price,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(country, ' '), '') AS country,
    imported_at
FROM staging_lines
