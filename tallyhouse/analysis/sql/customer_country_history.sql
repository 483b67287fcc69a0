WITH daily AS (
    SELECT customer_id, day, country
    FROM sold
    WHERE 'UNKNOWN' NOT IN (customer_id, country)
    GROUP BY 1, 2, 3
    QUALIFY rank() OVER (PARTITION BY customer_id, day ORDER BY count(*) DESC, country) = 1
),
stays AS (
    SELECT *,
        rank() OVER (PARTITION BY customer_id ORDER BY day)
        - rank() OVER (PARTITION BY customer_id, country ORDER BY day) AS stay
    FROM daily
)
SELECT
    customer_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY customer_id ORDER BY min(day)) AS valid_to,
    country, count(*)::INTEGER AS purchase_days
FROM stays
GROUP BY customer_id, country, stay
