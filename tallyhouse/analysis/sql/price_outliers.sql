WITH medians AS (
    SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM sold
    WHERE stock_code <> 'UNKNOWN'
    GROUP BY stock_code
    HAVING count(*) >= 10
)
SELECT
    staging_id, stock_code, unit_price, median_price, if(unit_price > median_price, 'high', 'low') AS direction,
    (amount - quantity * median_price::DECIMAL(24, 4))::DECIMAL(28, 4) AS revenue_effect
FROM sold JOIN medians USING (stock_code)
WHERE greatest(unit_price, median_price) >= 5 * least(unit_price, median_price)
