WITH daily AS (SELECT ifnull(country, 'UNKNOWN') AS country, day, sum(net) AS net FROM dated GROUP BY ALL),
calendar AS (
    SELECT country, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT country, min(day) AS first_day, max(max(day)) OVER () AS last_day FROM daily GROUP BY country)
),
series AS (SELECT country, day, ifnull(net, 0) AS net FROM calendar LEFT JOIN daily USING (country, day))
SELECT
    country, day AS sales_date, net::DECIMAL(28, 4) AS net_revenue,
    (sum(net) OVER (PARTITION BY country ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(28, 4) AS net_7_days,
    (sum(net) OVER (PARTITION BY country ORDER BY day RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(28, 4) AS net_28_days,
    (sum(net) OVER (PARTITION BY country, year(day) ORDER BY day))::DECIMAL(28, 4) AS net_year_to_date
FROM series
