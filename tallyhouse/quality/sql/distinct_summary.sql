SELECT metric, unique_count
FROM raw_profile
UNPIVOT (unique_count FOR metric IN (unique_invoices, unique_products, unique_customers, unique_countries))
