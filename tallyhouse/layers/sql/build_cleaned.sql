SELECT
    staging_id AS source_staging_id, invoice_no, stock_code, product_description, quantity, invoice_date,
    unit_price, customer_id, country, transaction_status, data_quality_flag
FROM kept
