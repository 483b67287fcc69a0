WITH published (report, figure) AS (
    SELECT 'sales_kpis', round(sum(net), 2) FROM dated
    UNION ALL SELECT 'monthly_growth', round(sum(net), 2) FROM dated GROUP BY month
    UNION ALL SELECT 'country_performance', round(sum(net), 2) FROM dated GROUP BY ifnull(country, 'UNKNOWN')
    UNION ALL (
        SELECT 'top_products', round(sum(amount), 2) FROM sold
        GROUP BY ifnull(stock_code, 'UNKNOWN') ORDER BY 2 DESC LIMIT 10
    )
    UNION ALL (
        SELECT 'top_customers', round(sum(net), 2) FROM dated
        GROUP BY ifnull(customer_id, 'UNKNOWN') ORDER BY 2 DESC LIMIT 10
    )
    UNION ALL
    SELECT 'cancellation_rate', (round(10000 * count_if(status = 'Cancelled') / count(*)) / 100)::DECIMAL(18, 2)
    FROM (SELECT min(status) AS status FROM dated WHERE invoice_no IS NOT NULL GROUP BY invoice_no)
)
SELECT name AS report, count(report) AS row_count, sum(figure)::DECIMAL(18, 2) AS control_total
FROM unnest([
    'sales_kpis', 'monthly_growth', 'country_performance', 'top_products', 'cancellation_rate', 'top_customers'
]) AS reports (name)
LEFT JOIN published ON report = name
GROUP BY name
