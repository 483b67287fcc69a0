WITH RECURSIVE links AS (
    SELECT code_a, code_b, pair_baskets / sum(pair_baskets) OVER (PARTITION BY code_a) AS share
    FROM basket_pairs
    WHERE pair_baskets >= 10
),
scores (iteration, stock_code, partners, linked_codes, score) AS (
    SELECT 0, code_a, count(*), count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY code_a
    UNION ALL
    SELECT iteration + 1, code_b, count(*), linked_codes, 0.15::DOUBLE / linked_codes + 0.85 * sum(score * share)
    FROM scores JOIN links ON code_a = stock_code
    WHERE iteration < 20
    GROUP BY iteration, code_b, linked_codes
)
SELECT stock_code, partners, score FROM scores WHERE iteration = 20
