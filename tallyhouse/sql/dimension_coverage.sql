-- Each dimension's size beside the values and gaps of the surviving rows.
SELECT dimension, source_values, dimension_rows, dimension_rows AS distinct_members, missing_keys
FROM (
    SELECT 'date', count(DISTINCT invoice_date::DATE), (SELECT count(*) FROM date_members),
        count(*) - count(invoice_date) FROM kept
    UNION ALL
    SELECT 'product', count(DISTINCT content.stock_code), (SELECT count(*) FROM product_members),
        count(*) - count(stock_code) FROM kept
    UNION ALL
    SELECT 'customer', count(DISTINCT content.customer_id), (SELECT count(*) FROM customer_members), 0 FROM kept
    UNION ALL
    SELECT 'country', count(DISTINCT content.country), (SELECT count(*) FROM country_members), 0 FROM kept
) AS counts (dimension, source_values, dimension_rows, missing_keys)
