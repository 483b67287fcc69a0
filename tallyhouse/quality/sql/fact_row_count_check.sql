SELECT
    count(*) AS analytics_rows, count(invoice_date) AS fact_rows,
    if(analytics_rows = fact_rows, 'PASS', 'FAIL') AS fact_row_count_check
FROM kept
