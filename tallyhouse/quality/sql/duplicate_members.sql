SELECT
    * EXCLUDE (imported_at),
    count(*) OVER (
        PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
    ) AS group_size
FROM staging_lines
QUALIFY group_size > 1
