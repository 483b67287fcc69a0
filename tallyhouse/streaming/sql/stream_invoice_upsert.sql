SELECT
    invoice_no, count(*) AS line_count, ifnull(sum(quantity), 0)::BIGINT AS units,
    ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue, min(invoice_date) AS first_time, max(invoice_date) AS last_time
FROM delivered
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
