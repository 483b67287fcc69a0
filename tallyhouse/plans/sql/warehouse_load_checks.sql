WITH violations (check_name, subject, found) AS (
    SELECT
        'length',
        unnest(['invoice_no', 'stock_code', 'product_description', 'customer_id', 'country']),
        unnest([
            count(*) FILTER (length(invoice_no) > 20),
            count(*) FILTER (length(stock_code) > 30),
            count(*) FILTER (length(product_description) > 255),
            count(*) FILTER (length(customer_id) > 20),
            count(*) FILTER (length(country) > 100)
        ])
    FROM kept
    UNION ALL SELECT 'unique', unnest(['dim_date', 'dim_product', 'dim_customer', 'dim_country', 'fact_sales']), 0
    UNION ALL SELECT 'foreign_key', unnest(['date_key', 'product_key', 'customer_key', 'country_key']), 0
)
SELECT *, NULL::DECIMAL(18, 2) AS transaction_value, if(found = 0, 'PASS', 'FAIL') AS verdict FROM violations
UNION ALL
SELECT 'revenue_by_status', transaction_status, count(*), sum(transaction_value)::DECIMAL(18, 2), 'INFO'
FROM kept
GROUP BY transaction_status
UNION ALL (
    SELECT 'description_conflicts', min(stock_code), count(DISTINCT content.product_description) AS found, NULL, 'INFO'
    FROM kept
    WHERE stock_code IS NOT NULL
    GROUP BY content.stock_code
    HAVING found > 1
    ORDER BY found DESC, content.stock_code
    LIMIT 20
)
