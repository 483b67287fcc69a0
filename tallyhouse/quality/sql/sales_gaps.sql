WITH quiet AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sold
    EXCEPT SELECT day FROM sold
),
trading_weekdays AS (
    SELECT dayofweek(day) FROM sold GROUP BY 1 QUALIFY 2 * count(DISTINCT day) >= max(count(DISTINCT day)) OVER ()
)
SELECT
    min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
    bool_and(dayofweek(day) NOT IN (FROM trading_weekdays)) AS usually_closed
FROM (SELECT day, day - (rank() OVER (ORDER BY day))::INTEGER AS run FROM quiet)
GROUP BY run
