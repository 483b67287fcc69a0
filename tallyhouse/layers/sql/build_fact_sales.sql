SELECT
    staging_id AS source_staging_id, date_key, product_key, customer_key, country_key, member_code AS stock_code,
    invoice_no, invoice_date AS invoice_datetime, hour(invoice_date)::TINYINT AS sales_hour, quantity, unit_price,
    transaction_status, data_quality_flag, COLUMNS('_(value|revenue)$')::DECIMAL(18, 4),
    (transaction_status = 'Completed')::TINYINT AS is_completed,
    (transaction_status = 'Cancelled')::TINYINT AS is_cancelled,
    (transaction_status = 'Adjustment')::TINYINT AS is_adjustment,
    (transaction_status = 'Review')::TINYINT AS is_review,
    (customer_id IS NOT NULL)::TINYINT AS has_customer_id
FROM keyed
