WITH sales AS (
    SELECT ifnull(country, 'UNKNOWN') AS market, nullif(customer_id, 'UNKNOWN') AS buyer, invoice_no, amount FROM sold
),
spending AS (SELECT *, sum(amount) OVER (PARTITION BY market, buyer) AS spent FROM sales)
SELECT
    market AS country, sum(amount)::DECIMAL(28, 4) AS revenue, count(DISTINCT buyer) AS customers,
    count(DISTINCT invoice_no) FILTER (buyer IS NOT NULL) / nullif(customers, 0) AS invoices_per_customer,
    first(buyer ORDER BY spent DESC, buyer) FILTER (buyer IS NOT NULL) AS top_customer,
    (max(spent) FILTER (buyer IS NOT NULL))::DOUBLE / revenue AS top_customer_share,
    sum(if(buyer IS NULL, amount, 0))::DOUBLE / revenue AS guest_share
FROM spending
GROUP BY market
