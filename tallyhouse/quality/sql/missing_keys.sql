SELECT
    max(missing_keys) FILTER (dimension = 'date') AS missing_date_keys,
    max(missing_keys) FILTER (dimension = 'product') AS missing_product_keys,
    max(missing_keys) FILTER (dimension = 'customer') AS missing_customer_keys,
    max(missing_keys) FILTER (dimension = 'country') AS missing_country_keys
FROM dimension_coverage
