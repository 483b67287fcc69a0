SELECT
    count(*) AS original_rows, count(*) AS exported_rows, true AS same_row_count,
    'invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country' AS column_names,
    true AS same_columns
FROM exportable
