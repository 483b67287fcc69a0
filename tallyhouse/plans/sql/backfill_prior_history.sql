WITH earlier_lines AS (
    SELECT
        min(sales_key) AS prior_sales_key,
        upper(nullif(trim(invoice_no, ' '), '')) AS invoice_no,
        invoice_datetime,
        strftime(invoice_datetime, '%Y%m%d')::INTEGER AS date_key,
        ifnull(upper(nullif(trim(stock_code, ' '), '')), 'UNKNOWN') AS stock_code,
        ifnull(upper(nullif(trim(customer_id, ' '), '')), 'UNKNOWN') AS customer_id,
        ifnull(upper(nullif(trim(country_name, ' '), '')), 'UNKNOWN') AS country_name,
        quantity,
        unit_price
    FROM prior_facts
    LEFT JOIN prior_products USING (product_key)
    LEFT JOIN prior_customers USING (customer_key)
    LEFT JOIN prior_countries USING (country_key)
    WHERE invoice_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN starts_with(invoice_no, 'C') THEN 'Cancelled'
        WHEN quantity < 0 THEN 'Adjustment'
        WHEN quantity > 0 AND unit_price > 0 THEN 'Completed'
        ELSE 'Review'
    END AS transaction_status,
    (quantity * unit_price::DECIMAL(24, 4))::DECIMAL(18, 4) AS transaction_value,
    if(transaction_status IN ('Completed', 'Cancelled'), transaction_value, 0)::DECIMAL(18, 4) AS net_revenue
FROM earlier_lines AS earlier
WHERE NOT EXISTS (
    FROM kept
    WHERE content.invoice_no IS NOT DISTINCT FROM earlier.invoice_no
        AND invoice_date = earlier.invoice_datetime
        AND quantity IS NOT DISTINCT FROM earlier.quantity
        AND unit_price IS NOT DISTINCT FROM earlier.unit_price
        AND ifnull(content.stock_code, 'UNKNOWN') = earlier.stock_code
        AND ifnull(content.customer_id, 'UNKNOWN') = earlier.customer_id
        AND ifnull(content.country, 'UNKNOWN') = earlier.country_name
)
