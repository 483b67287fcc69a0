SELECT
    year(month)::SMALLINT AS calendar_year, month(month)::TINYINT AS calendar_month, monthname(month) AS month_name,
    total::DECIMAL(18, 2) AS total_net_revenue,
    earlier::DECIMAL(18, 2) AS previous_month_revenue,
    (round(10000 * (total - earlier) / nullif(earlier, 0)) / 100)::DECIMAL(18, 2) AS growth_percentage
FROM (SELECT month, sum(net) AS total, lag(sum(net)) OVER (ORDER BY month) AS earlier FROM dated GROUP BY month)
