WITH RECURSIVE links AS (
    SELECT code_a, code_b FROM basket_pairs
    WHERE pair_baskets >= 5 AND 8 * pair_baskets >= baskets_a + baskets_b - pair_baskets
),
reached (stock_code, lower_code) AS (
    SELECT stock_code, stock_code FROM basket_items
    UNION
    SELECT code_b, lower_code FROM reached JOIN links ON code_a = stock_code AND lower_code < code_b
)
SELECT stock_code, min(lower_code) AS family_code, count(*) OVER (PARTITION BY min(lower_code)) AS family_size
FROM reached
GROUP BY stock_code
