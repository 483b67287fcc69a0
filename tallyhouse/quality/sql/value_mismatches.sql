SELECT
    sales_key, quantity, unit_price, transaction_value AS stored_value,
    (quantity * unit_price::DECIMAL(24, 4))::DECIMAL(28, 4) AS expected_value,
    (stored_value - expected_value)::DECIMAL(28, 4) AS difference
FROM prior_facts
WHERE difference <> 0
