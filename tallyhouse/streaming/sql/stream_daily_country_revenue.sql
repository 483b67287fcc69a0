SELECT
    invoice_date::DATE AS sales_date, ifnull(country, 'UNKNOWN') AS country, count(*) AS line_count,
    count(*) FILTER (transaction_status = 'Cancelled') AS cancelled_lines,
    ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue
FROM delivered
WHERE imported_at <= invoice_date + INTERVAL 14 DAYS
GROUP BY ALL
