SELECT
    invoice_no, min(invoice_date) AS invoice_time,
    first(customer_id ORDER BY staging_id) FILTER (customer_id IS NOT NULL) AS customer_id,
    first(country ORDER BY staging_id) FILTER (country IS NOT NULL) AS country,
    count(*) AS line_count, count(DISTINCT stock_code) AS products, ifnull(sum(quantity), 0)::BIGINT AS units,
    ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue, starts_with(invoice_no, 'C') AS is_cancellation,
    count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1 AS is_mixed
FROM dated
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
