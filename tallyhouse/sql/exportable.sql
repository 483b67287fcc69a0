-- The sheet rows whose numbers fit the staging types, as a CSV export gives them back.
-- NaN is sought as text because DuckDB answers isnan() from Parquet statistics, which leave NaN out.
WITH cells AS (
    SELECT * REPLACE (
        if(unitprice::VARCHAR LIKE '%nan', NULL, unitprice) AS unitprice,
        if(customerid::VARCHAR LIKE '%nan', NULL, customerid) AS customerid
    )
    FROM sheet_rows
)
SELECT
    nullif(invoiceno, '') AS invoice_no, nullif(stockcode, '') AS stock_code, nullif(description, '') AS description,
    try_cast(quantity AS INTEGER) AS quantity, date_trunc('second', invoicedate) AS invoice_date,
    try_cast(unitprice::VARCHAR AS DECIMAL(12, 4)) AS unit_price,
    try_cast(customerid AS HUGEINT)::VARCHAR AS customer_id, nullif(country, '') AS country
FROM cells
WHERE (cells.quantity IS NULL OR try_cast(cells.quantity AS INTEGER) IS NOT NULL)
    AND (unitprice IS NULL OR unit_price IS NOT NULL)
    AND (customerid IS NULL OR customer_id IS NOT NULL AND customerid = floor(customerid))
