WITH compared AS (
    SELECT
        (month + to_months(shift))::DATE AS month_start,
        ifnull(sum(quantity) FILTER (shift = 0), 0) AS units, ifnull(sum(amount) FILTER (shift = 0), 0) AS earned,
        ifnull(sum(quantity) FILTER (shift = 1), 0) AS units_before,
        ifnull(sum(amount) FILTER (shift = 1), 0) AS earned_before
    FROM (SELECT *, unnest([0, 1]) AS shift FROM sold)
    GROUP BY month_start, ifnull(stock_code, 'UNKNOWN')
),
valued AS (
    SELECT
        *, least(units, units_before) > 0 AS in_both,
        ((earned_before * 10000)::HUGEINT * (units - units_before) // greatest(units_before, 1))::BIGINT * 0.0001
            AS by_volume
    FROM compared
)
SELECT
    month_start,
    sum(earned_before)::DECIMAL(28, 4) AS previous_revenue,
    sum(if(in_both, by_volume, 0))::DECIMAL(28, 4) AS volume_effect,
    sum(if(in_both, earned - earned_before - by_volume, 0))::DECIMAL(28, 4) AS price_effect,
    sum(if(in_both, 0, earned))::DECIMAL(28, 4) AS gained_revenue,
    sum(if(in_both, 0, -earned_before))::DECIMAL(28, 4) AS lost_revenue,
    sum(earned)::DECIMAL(28, 4) AS revenue
FROM valued
WHERE month_start <= (SELECT max(month) FROM sold)
GROUP BY month_start
