WITH arrivals AS (
    SELECT
        date_trunc('month', min(invoice_date))::DATE AS month_start, ifnull(min(net), 0) AS value,
        min(imported_at)::DATE AS arrived_on
    FROM copies
    WHERE invoice_date IS NOT NULL
    GROUP BY content
)
SELECT
    month_start,
    sum(if(is_late, 0, value))::DECIMAL(28, 4) AS net_at_close,
    count(*) FILTER (is_late) AS late_lines,
    sum(if(is_late, value, 0))::DECIMAL(28, 4) AS late_net,
    sum(value)::DECIMAL(28, 4) AS net_revenue,
    max(arrived_on) AS last_changed_on
FROM (SELECT *, arrived_on >= month_start + INTERVAL '1 month 3 days' AS is_late FROM arrivals)
GROUP BY month_start
