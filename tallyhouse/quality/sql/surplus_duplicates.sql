SELECT
    staging_id, invoice_no, stock_code, product_description, quantity, invoice_date, unit_price, customer_id, country,
    copy_no AS duplicate_rank
FROM copies
WHERE copy_no > 1
