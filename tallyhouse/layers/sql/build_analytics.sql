SELECT
    staging_id AS source_staging_id, invoice_no, stock_code, product_description, quantity, invoice_date,
    full_date AS invoice_date_only, unit_price, customer_id, country, transaction_status, data_quality_flag,
    COLUMNS('_(value|revenue)$')::DECIMAL(18, 4),
    calendar_year AS sales_year, calendar_quarter AS sales_quarter, calendar_month AS sales_month,
    month_name AS sales_month_name, week_of_year AS sales_week, day_of_month AS sales_day,
    day_name AS sales_day_name, hour(invoice_date)::TINYINT AS sales_hour,
    ifnull(is_weekend, 0)::TINYINT AS is_weekend,
    (transaction_status = 'Completed')::TINYINT AS is_completed,
    (transaction_status = 'Cancelled')::TINYINT AS is_cancelled,
    (transaction_status = 'Adjustment')::TINYINT AS is_adjustment,
    (transaction_status = 'Review')::TINYINT AS is_review,
    (customer_id IS NOT NULL)::TINYINT AS has_customer_id
FROM kept LEFT JOIN date_members ON full_date = invoice_date::DATE
