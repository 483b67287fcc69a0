SELECT
    stock_code, count(*) AS line_count, ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue,
    ifnull(sum(net), 0)::DOUBLE / (SELECT nullif(sum(net), 0) FROM dated)::DOUBLE AS revenue_share
FROM dated
WHERE stock_code <> 'UNKNOWN' AND translate(stock_code, '0123456789', '') = stock_code
GROUP BY stock_code
