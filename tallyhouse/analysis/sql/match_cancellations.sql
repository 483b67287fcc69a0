SELECT
    c.staging_id AS cancel_staging_id, s.staging_id AS sale_staging_id,
    date_sub('second', s.invoice_date, c.invoice_date) AS lag_seconds,
    CASE
        WHEN ('UNKNOWN' NOT IN (c.customer_id, c.stock_code)) IS NOT TRUE THEN 'unidentified'
        WHEN s.staging_id IS NULL THEN 'no_sale'
        WHEN (c.quantity < 0) IS NOT TRUE THEN 'irregular'
        ELSE ['excess', 'full', 'partial'][2 + sign(s.quantity + c.quantity)]
    END AS outcome
FROM dated c
LEFT JOIN sold s
    ON s.customer_id = nullif(c.customer_id, 'UNKNOWN') AND s.stock_code = nullif(c.stock_code, 'UNKNOWN')
    AND s.invoice_date <= c.invoice_date
WHERE c.status = 'Cancelled'
QUALIFY rank() OVER (PARTITION BY c.staging_id ORDER BY s.invoice_date DESC, s.staging_id DESC) = 1
