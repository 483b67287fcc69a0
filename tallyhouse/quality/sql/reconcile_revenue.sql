SELECT *, (SELECT if(count(*) = count(invoice_date), 'PASS', 'FAIL') FROM kept) AS fact_row_count_check
FROM (
    SELECT 'Analytics Layer' AS source_table, count(*) AS total_rows, sum(COLUMNS('_(value|revenue)$'))::DECIMAL(18, 2)
    FROM kept
    UNION ALL
    SELECT 'Fact Sales', count(*), sum(COLUMNS('_(value|revenue)$'))::DECIMAL(18, 2) FROM keyed
)
