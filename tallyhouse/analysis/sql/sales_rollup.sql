SELECT
    period, all_countries, if(all_countries, 'ALL', ifnull(country, 'UNKNOWN')) AS country,
    count(*) AS line_count, count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS customers, ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue
FROM (
    SELECT *, unnest([false, true]) AS all_countries
    FROM (
        SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y-Q') || quarter(day), strftime(day, '%Y'), 'ALL'])
            AS period
        FROM dated
    )
)
GROUP BY ALL
