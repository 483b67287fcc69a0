-- NaN is sought as text because DuckDB answers isnan() from Parquet statistics, which leave NaN out.
WITH filled AS (
    SELECT
        count(*) AS total,
        [
            count(invoiceno), count(stockcode), count(description), count(quantity), count(invoicedate),
            count(*) FILTER (unitprice::VARCHAR NOT LIKE '%nan'),
            count(*) FILTER (customerid::VARCHAR NOT LIKE '%nan'),
            count(country)
        ] AS counts
    FROM sheet_rows
),
per_column AS (
    SELECT
        total,
        unnest([
            'invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date',
            'unit_price', 'customer_id', 'country'
        ]) AS column_name,
        unnest(['string', 'string', 'string', 'bigint', 'timestamp_ntz', 'double', 'double', 'string']) AS data_type,
        total - unnest(counts) AS missing_count
    FROM filled
)
SELECT
    * EXCLUDE (total),
    (round_even(10000 * missing_count / nullif(total, 0), 0) / 100)::DECIMAL(18, 2) AS missing_percentage
FROM per_column
