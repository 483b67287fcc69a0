SELECT
    sum(if(status = 'Completed', net, 0))::DECIMAL(18, 2) AS total_completed_revenue,
    sum(net)::DECIMAL(18, 2) AS total_net_revenue,
    count(DISTINCT invoice_no) FILTER (status = 'Completed') AS completed_invoices,
    (sum(quantity) FILTER (status = 'Completed'))::BIGINT AS units_sold,
    count(DISTINCT customer_id) AS identified_customers
FROM dated
