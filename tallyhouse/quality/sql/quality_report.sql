SELECT
    unnest(range(1, 15))::INTEGER AS position,
    unnest([
        'Total rows', 'Total columns', 'Exact duplicate rows', 'Missing customer IDs', 'Missing descriptions',
        'Negative quantities', 'Zero quantities', 'Negative unit prices', 'Zero unit prices',
        'Cancelled transaction rows', 'Unique invoices', 'Unique products', 'Unique customers', 'Unique countries'
    ]) AS metric,
    unnest([
        imported_rows, 8, duplicate_rows, null_customers, null_descriptions,
        negative_quantity, zero_quantity, negative_unit_price, zero_unit_price,
        cancelled_rows, unique_invoices, unique_products, unique_customers, unique_countries
    ]) AS value
FROM raw_profile
