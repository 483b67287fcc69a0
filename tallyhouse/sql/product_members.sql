-- The product dimension.
WITH ballots AS (
    SELECT
        content.stock_code AS code, content.product_description AS candidate,
        count(*) AS votes, min(stock_code) AS code_spelling, min(product_description) AS spelling
    FROM kept
    WHERE content.stock_code <> 'UNKNOWN'
    GROUP BY 1, 2
)
SELECT
    1 + rank() OVER (ORDER BY code) AS product_key,
    min(code_spelling) AS stock_code,
    ifnull(first(spelling ORDER BY votes DESC, candidate NULLS FIRST), 'Description Unavailable') AS product_description
FROM ballots
GROUP BY code
UNION ALL SELECT 1, 'UNKNOWN', 'Unknown Product'
