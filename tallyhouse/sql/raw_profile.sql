-- One row of counts over the raw staged rows.
SELECT
    count(*) AS imported_rows,
    min(invoice_date) AS earliest_transaction,
    max(invoice_date) AS latest_transaction,
    count(*) FILTER (ifnull(trim(customer_id, ' '), '') = '') AS missing_customer_id,
    count(*) FILTER (ifnull(trim(description, ' '), '') = '') AS missing_description,
    count(*) - count(
        DISTINCT (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
    ) AS duplicate_rows,
    (round_even(10000 * duplicate_rows / nullif(imported_rows, 0), 0) / 100)::DECIMAL(18, 2) AS duplicate_percentage,
    count(*) FILTER (starts_with(invoice_no, 'C')) AS cancelled_rows,
    count(DISTINCT invoice_no) FILTER (starts_with(invoice_no, 'C')) AS cancelled_invoices,
    count(*) - count(customer_id) AS null_customers,
    count(*) - count(description) AS null_descriptions,
    count(*) FILTER (quantity < 0) AS negative_quantity,
    count(*) FILTER (quantity = 0) AS zero_quantity,
    count(*) FILTER (unit_price < 0) AS negative_unit_price,
    count(*) FILTER (unit_price = 0) AS zero_unit_price,
    count(DISTINCT invoice_no) AS unique_invoices,
    count(DISTINCT stock_code) AS unique_products,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT country) AS unique_countries
FROM staging_lines
