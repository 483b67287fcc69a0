SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT
        customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
        count(DISTINCT invoice_no) AS frequency, sum(amount)::DECIMAL(28, 4) AS monetary
    FROM sold
    WHERE customer_id <> 'UNKNOWN'
    GROUP BY customer_id
)
