-- Every ordered pair of different products that share a basket, with the baskets of both and of each.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM basket_items)
SELECT
    a.stock_code AS code_a, b.stock_code AS code_b,
    count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY ALL
