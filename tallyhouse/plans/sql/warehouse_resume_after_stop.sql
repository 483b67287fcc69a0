SELECT 'cleaned_lines' AS table_name, count(*) AS row_count, NULL AS net_revenue, 1::BIGINT AS audit_rows FROM kept
UNION ALL SELECT 'analytics_lines', count(*), sum(net)::DECIMAL(28, 4), 1 FROM kept
UNION ALL SELECT 'fact_sales', count(*), sum(net)::DECIMAL(28, 4), 1 FROM dated
UNION ALL SELECT 'dim_date', count(*), NULL, 0 FROM date_members
UNION ALL SELECT 'dim_product', count(*), NULL, 0 FROM product_members
UNION ALL SELECT 'dim_customer', count(*), NULL, 0 FROM customer_members
UNION ALL SELECT 'dim_country', count(*), NULL, 0 FROM country_members
