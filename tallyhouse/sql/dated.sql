-- The surviving rows that have a date, with text in upper case.
SELECT
    staging_id, content.*, invoice_date::DATE AS day, date_trunc('month', invoice_date)::DATE AS month,
    transaction_status AS status, amount, net
FROM kept
WHERE invoice_date IS NOT NULL
