SELECT
    *, pair_baskets / baskets_a AS confidence_a_to_b, pair_baskets / baskets_b AS confidence_b_to_a,
    pair_baskets * (SELECT count(DISTINCT invoice_no) FROM basket_items) / (baskets_a * baskets_b) AS lift
FROM basket_pairs
WHERE code_a < code_b AND pair_baskets >= 10
