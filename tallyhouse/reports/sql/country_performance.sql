SELECT
    country_name, sum(net)::DECIMAL(18, 2) AS total_net_revenue,
    count(DISTINCT content.invoice_no) AS total_invoices, count(DISTINCT content.customer_id) AS identified_customers
FROM keyed
GROUP BY ALL
