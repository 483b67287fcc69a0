SELECT
    loss.staging_id, loss.stock_code, loss.invoice_date, -loss.quantity::BIGINT AS lost_units,
    first(sale.unit_price ORDER BY sale.invoice_date DESC, sale.staging_id DESC) AS last_price,
    (lost_units * last_price::DECIMAL(19, 4))::DECIMAL(28, 4) AS lost_value
FROM dated loss
LEFT JOIN sold sale ON sale.stock_code = nullif(loss.stock_code, 'UNKNOWN') AND sale.invoice_date <= loss.invoice_date
WHERE loss.status = 'Adjustment'
GROUP BY loss.staging_id, loss.stock_code, loss.invoice_date, loss.quantity
