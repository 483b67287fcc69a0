WITH probe AS (
    SELECT * FROM sold
    WHERE 'UNKNOWN' NOT IN (invoice_no, customer_id, stock_code)
    ORDER BY invoice_date DESC, staging_id DESC
    LIMIT 1
)
SELECT lookup, count(*) AS line_count, ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue
FROM (
    SELECT 'invoice' AS lookup, net FROM dated SEMI JOIN probe USING (invoice_no)
    UNION ALL SELECT 'day_status', net FROM dated SEMI JOIN probe USING (day, status)
    UNION ALL SELECT 'customer_month', net FROM dated SEMI JOIN probe USING (customer_id, month)
    UNION ALL SELECT 'product_month', net FROM dated SEMI JOIN probe USING (stock_code, month)
)
GROUP BY lookup
