SELECT
    year(month)::SMALLINT AS calendar_year, month(month)::TINYINT AS calendar_month, monthname(month) AS month_name,
    sum(if(status = 'Completed', net, 0))::DECIMAL(18, 2) AS completed_revenue,
    sum(if(status = 'Cancelled', abs(net), 0))::DECIMAL(18, 2) AS cancelled_value,
    sum(net)::DECIMAL(18, 2) AS net_revenue
FROM dated
GROUP BY month
