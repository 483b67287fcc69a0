SELECT
    count(DISTINCT invoice_no) AS total_invoices,
    count(DISTINCT invoice_no) FILTER (status = 'Cancelled') AS cancelled_invoices,
    (round(10000 * cancelled_invoices / nullif(total_invoices, 0)) / 100)::DECIMAL(18, 2) AS cancellation_rate
FROM dated
