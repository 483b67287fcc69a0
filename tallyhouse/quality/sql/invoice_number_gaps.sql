WITH numbered AS (
    SELECT
        regexp_replace(content.invoice_no, '[\p{Z}\p{Cc}\p{Cf}]', '', 'g') AS number,
        try_cast(regexp_extract(number, '^[A-Z]*([0-9]+)$', 1) AS BIGINT) AS serial,
        invoice_date
    FROM kept
    WHERE content.invoice_no IS NOT NULL
)
SELECT
    serial + 1 AS first_missing, lead(serial) OVER in_order - 1 AS last_missing,
    last_missing - serial AS missing_invoices,
    issued_at AS issued_after, lead(issued_at) OVER in_order AS issued_before
FROM (SELECT serial, min(invoice_date) AS issued_at FROM numbered WHERE serial IS NOT NULL GROUP BY serial)
WINDOW in_order AS (ORDER BY serial)
QUALIFY missing_invoices > 0
UNION ALL BY NAME
SELECT number AS unreadable_number, min(invoice_date) AS issued_after, max(invoice_date) AS issued_before
FROM numbered
WHERE serial IS NULL
GROUP BY number
