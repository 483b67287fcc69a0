SELECT
    imported_at::DATE AS load_date,
    count(*) AS loaded_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) - count(customer_id) AS missing_customers,
    count(*) - count(product_description) AS missing_descriptions,
    count(*) - count(invoice_date) AS undated_rows,
    count(*) FILTER (imported_at::DATE - invoice_date::DATE > 1) AS late_rows,
    max(imported_at::DATE - invoice_date::DATE)::INTEGER AS max_delay_days
FROM copies
GROUP BY 1
