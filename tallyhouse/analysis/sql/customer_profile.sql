WITH purchases AS (
    SELECT
        *,
        nullif(day - lag(day) OVER (PARTITION BY customer_id ORDER BY day), 0) AS gap,
        sum(amount) OVER (PARTITION BY customer_id, stock_code) AS spent
    FROM sold
    WHERE customer_id <> 'UNKNOWN'
)
SELECT
    customer_id, min(day) AS first_purchase, max(day) AS last_purchase, count(DISTINCT day) AS purchase_days,
    count(DISTINCT invoice_no) AS invoices, count(DISTINCT stock_code) AS products,
    sum(amount)::DECIMAL(28, 4) AS revenue, median(gap) AS median_gap_days, max(gap)::INTEGER AS longest_gap_days,
    first(stock_code ORDER BY spent DESC, stock_code) FILTER (stock_code IS NOT NULL) AS top_product
FROM purchases
GROUP BY customer_id
