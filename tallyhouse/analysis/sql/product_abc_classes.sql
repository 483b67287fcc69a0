SELECT
    stock_code, revenue, position, so_far::DOUBLE / total AS cumulative_share,
    CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *, rank() OVER best AS position, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM (SELECT stock_code, sum(amount)::DECIMAL(28, 4) AS revenue FROM sold WHERE stock_code <> 'UNKNOWN' GROUP BY 1)
    WINDOW best AS (ORDER BY revenue DESC, stock_code)
)
