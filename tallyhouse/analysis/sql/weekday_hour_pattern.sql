SELECT
    (slot // 24 + 1)::TINYINT AS day_of_week, (slot % 24)::TINYINT AS sales_hour,
    count(DISTINCT invoice_no) AS invoices, ifnull(sum(quantity), 0)::BIGINT AS units,
    ifnull(sum(amount), 0)::DECIMAL(28, 4) AS revenue,
    revenue::DOUBLE / (SELECT sum(amount) FROM sold) AS revenue_share
FROM range(168) AS week (slot) LEFT JOIN sold ON slot = dayofweek(day) * 24 + hour(invoice_date)
GROUP BY slot
