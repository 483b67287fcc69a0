WITH timely AS (
    SELECT content.*, transaction_status AS status
    FROM copies
    WHERE imported_at <= invoice_date + INTERVAL 14 DAYS AND 'UNKNOWN' NOT IN (content.customer_id, content.stock_code)
)
SELECT DISTINCT
    customer_id, stock_code, s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_time,
    c.invoice_no AS cancel_invoice_no, c.invoice_date AS cancel_time
FROM timely s JOIN timely c USING (customer_id, stock_code)
WHERE s.status = 'Completed' AND c.status = 'Cancelled'
    AND c.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOURS
