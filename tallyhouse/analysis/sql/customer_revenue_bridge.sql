WITH monthly AS (
    SELECT customer_id, month, sum(amount) AS spent, month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM sold
    WHERE customer_id <> 'UNKNOWN'
    GROUP BY customer_id, month
),
shifted AS (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, spent AS spent_before FROM monthly)
SELECT
    month AS month_start,
    CASE
        WHEN is_first THEN 'new' WHEN spent IS NULL THEN 'lapsed' WHEN spent_before IS NULL THEN 'returned'
        ELSE 'retained'
    END AS movement,
    count(*) AS customers,
    ifnull(sum(spent), 0)::DECIMAL(28, 4) AS revenue,
    ifnull(sum(spent_before), 0)::DECIMAL(28, 4) AS previous_revenue
FROM monthly FULL JOIN shifted USING (customer_id, month)
WHERE month <= (SELECT max(month) FROM monthly)
GROUP BY 1, 2
