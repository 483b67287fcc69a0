WITH tallies AS (
    SELECT 'prior_facts' AS table_name, MAP {
        'sales_key unique': count(sales_key) - count(DISTINCT sales_key),
        'date_key not_null': count(*) - count(date_key),
        'product_key not_null': count(*) - count(product_key),
        'customer_key not_null': count(*) - count(customer_key),
        'country_key not_null': count(*) - count(country_key),
        'product_key foreign_key':
            count(product_key) FILTER (product_key NOT IN (SELECT product_key FROM prior_products)),
        'customer_key foreign_key':
            count(customer_key) FILTER (customer_key NOT IN (SELECT customer_key FROM prior_customers)),
        'country_key foreign_key':
            count(country_key) FILTER (country_key NOT IN (SELECT country_key FROM prior_countries)),
        'invoice_no length': count(*) FILTER (length(invoice_no) > 20)
    } AS counts FROM prior_facts
    UNION ALL
    SELECT 'prior_products', MAP {
        'stock_code unique': count(member) - count(DISTINCT member),
        'stock_code length': count(*) FILTER (length(stock_code) > 30),
        'product_description length': count(*) FILTER (length(product_description) > 255)
    } FROM (SELECT *, upper(trim(stock_code, ' ')) AS member FROM prior_products)
    UNION ALL
    SELECT 'prior_customers', MAP {
        'customer_id unique': count(member) - count(DISTINCT member),
        'customer_id length': count(*) FILTER (length(customer_id) > 20)
    } FROM (SELECT *, upper(trim(customer_id, ' ')) AS member FROM prior_customers)
    UNION ALL
    SELECT 'prior_countries', MAP {
        'country_name unique': count(member) - count(DISTINCT member),
        'country_name length': count(*) FILTER (length(country_name) > 100)
    } FROM (SELECT *, upper(trim(country_name, ' ')) AS member FROM prior_countries)
    UNION ALL
    SELECT 'staging_lines', MAP {
        'invoice_no length': count(*) FILTER (length(invoice_no) > 20),
        'stock_code length': count(*) FILTER (length(stock_code) > 30),
        'description length': count(*) FILTER (length(description) > 255),
        'customer_id length': count(*) FILTER (length(customer_id) > 20),
        'country length': count(*) FILTER (length(country) > 100)
    } FROM staging_lines
)
SELECT
    table_name, split_part(entry.key, ' ', 1) AS column_name, split_part(entry.key, ' ', 2) AS rule,
    entry.value AS violations, if(entry.value = 0, 'PASS', 'FAIL') AS verdict
FROM (SELECT table_name, unnest(map_entries(counts)) AS entry FROM tallies)
