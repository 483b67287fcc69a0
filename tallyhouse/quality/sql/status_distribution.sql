SELECT
    transaction_status, count(*) AS total_rows,
    (round(10000 * count(*) / (SELECT count(*) FROM kept)) / 100)::DECIMAL(18, 2) AS percentage
FROM kept
GROUP BY 1
