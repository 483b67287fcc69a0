WITH calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start,
        dayofmonth(max(day))::INTEGER AS cutoff_day
    FROM dated
),
months AS (
    SELECT month_start, cutoff_day, ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_to_cutoff
    FROM calendar LEFT JOIN dated ON month = month_start AND dayofmonth(day) <= cutoff_day
    GROUP BY ALL
)
SELECT
    now.*,
    (now.net_to_cutoff - m.net_to_cutoff)::DOUBLE / nullif(m.net_to_cutoff, 0) AS month_growth,
    (now.net_to_cutoff - y.net_to_cutoff)::DOUBLE / nullif(y.net_to_cutoff, 0) AS year_growth
FROM months now
LEFT JOIN months m ON m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.month_start = now.month_start - INTERVAL 1 YEAR
