WITH busiest AS (
    SELECT date_trunc('month', imported_at) FROM staging_lines GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
remaining AS (
    SELECT *
    FROM copies
    WHERE invoice_date IS NOT NULL AND date_trunc('month', imported_at) NOT IN (FROM busiest)
    QUALIFY staging_id = min(staging_id) OVER (PARTITION BY content)
)
SELECT
    staging_id AS source_staging_id, copy_no > 1 AS restored, invoice_no,
    strftime(invoice_date, '%Y%m%d')::INTEGER AS date_key, customer_key, country_key, transaction_status,
    net::DECIMAL(18, 4) AS net_revenue
FROM remaining
JOIN customer_members AS customer ON upper(customer.customer_id) = ifnull(content.customer_id, 'UNKNOWN')
JOIN country_members ON upper(country_name) = ifnull(content.country, 'UNKNOWN')
