SELECT
    country, quarter_start, (rank() OVER (market ORDER BY revenue DESC, stock_code))::INTEGER AS position,
    stock_code, revenue, units, revenue::DOUBLE / sum(revenue) OVER market AS market_share
FROM (
    SELECT
        ifnull(country, 'UNKNOWN') AS country, date_trunc('quarter', day)::DATE AS quarter_start,
        ifnull(stock_code, 'UNKNOWN') AS stock_code,
        sum(amount)::DECIMAL(28, 4) AS revenue, sum(quantity)::BIGINT AS units
    FROM sold
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY country, quarter_start)
QUALIFY position <= 5
