SELECT
    imported_rows, earliest_transaction, latest_transaction, missing_customer_id, missing_description,
    duplicate_rows, duplicate_percentage, cancelled_rows, cancelled_invoices
FROM raw_profile
