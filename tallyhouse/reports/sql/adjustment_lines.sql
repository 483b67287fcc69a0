SELECT
    staging_id AS source_staging_id, invoice_no, stock_code, product_description, quantity, unit_price,
    customer_id, country
FROM negative_lines
