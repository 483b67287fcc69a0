SELECT
    sales_key, date_key, strftime(invoice_datetime, '%Y%m%d')::INTEGER AS expected_key, transaction_value,
    CASE
        WHEN invoice_datetime IS NULL THEN 'missing_time'
        WHEN date_key IS NULL THEN 'missing_key'
        WHEN date_key // 100 = strftime(invoice_datetime, '%Y%m')::INTEGER THEN 'wrong_day'
        ELSE 'wrong_month'
    END AS problem
FROM prior_facts
WHERE date_key IS DISTINCT FROM expected_key
