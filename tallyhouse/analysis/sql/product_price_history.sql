WITH going AS (
    SELECT stock_code, month, unit_price
    FROM sold
    WHERE stock_code <> 'UNKNOWN'
    GROUP BY 1, 2, 3
    QUALIFY rank() OVER (PARTITION BY stock_code, month ORDER BY count(*) DESC, unit_price) = 1
),
runs AS (
    SELECT *,
        rank() OVER (PARTITION BY stock_code ORDER BY month)
        - rank() OVER (PARTITION BY stock_code, unit_price ORDER BY month) AS run
    FROM going
)
SELECT
    stock_code, min(month) AS valid_from,
    lead(min(month)) OVER (PARTITION BY stock_code ORDER BY min(month)) AS valid_to,
    unit_price, count(*)::INTEGER AS selling_months
FROM runs
GROUP BY stock_code, unit_price, run
