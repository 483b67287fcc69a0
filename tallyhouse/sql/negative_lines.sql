-- The surviving negative rows that have an invoice number and are not cancellations.
SELECT *, if(customer_id IS NULL, 'Missing Customer', 'Identified Customer') AS customer_status
FROM kept
WHERE quantity < 0 AND NOT starts_with(content.invoice_no, 'C')
