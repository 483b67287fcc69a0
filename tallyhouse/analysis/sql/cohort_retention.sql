WITH purchases AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort, max(month) OVER () AS latest
    FROM sold
    WHERE customer_id <> 'UNKNOWN'
),
grid AS (
    SELECT
        cohort AS cohort_month, unnest(generate_series(0, date_diff('month', cohort, latest)))::INTEGER AS months_since,
        count(DISTINCT customer_id) AS cohort_size
    FROM purchases
    GROUP BY cohort, latest
)
SELECT
    grid.*, count(DISTINCT customer_id) AS active_customers, ifnull(sum(amount), 0)::DECIMAL(28, 4) AS revenue,
    active_customers / cohort_size AS retention
FROM grid LEFT JOIN purchases ON cohort = cohort_month AND date_diff('month', cohort, month) = months_since
GROUP BY 1, 2, 3
