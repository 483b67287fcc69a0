SELECT transaction_status, count(*) AS total_rows, sum(COLUMNS('_(value|revenue)$'))::DECIMAL(18, 2)
FROM kept
GROUP BY ALL
