WITH purchases AS (SELECT * FROM sold WHERE customer_id <> 'UNKNOWN' AND stock_code <> 'UNKNOWN'),
reversals AS (
    SELECT c.month, abs(c.amount) AS value, max(s.month) AS sale_month
    FROM dated c
    JOIN purchases s USING (customer_id, stock_code)
    WHERE c.status = 'Cancelled' AND s.invoice_date <= c.invoice_date
    GROUP BY c.staging_id, c.month, c.amount
),
cells AS (
    SELECT
        sale_month, date_diff('month', sale_month, month)::INTEGER AS months_later, count(*) AS cancelled_lines,
        ifnull(sum(value), 0)::DECIMAL(28, 4) AS cancelled_value
    FROM reversals
    GROUP BY 1, 2
)
SELECT
    *,
    (sum(cancelled_value) OVER (PARTITION BY sale_month ORDER BY months_later))::DOUBLE
        / (SELECT sum(amount) FROM purchases WHERE month = sale_month)::DOUBLE AS share_so_far
FROM cells
