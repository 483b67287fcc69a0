SELECT
    *,
    units_cancelled / nullif(units_sold, 0) AS unit_rate,
    unit_rate / nullif(sum(units_cancelled) OVER () / nullif(sum(units_sold) OVER (), 0), 0) AS rate_index
FROM (
    SELECT
        stock_code,
        ifnull(sum(quantity) FILTER (status = 'Completed'), 0)::BIGINT AS units_sold,
        ifnull(sum(abs(quantity::BIGINT)) FILTER (status = 'Cancelled'), 0)::BIGINT AS units_cancelled,
        ifnull(sum(abs(amount)) FILTER (status = 'Cancelled'), 0)::DECIMAL(28, 4) AS cancelled_value,
        count(DISTINCT nullif(customer_id, 'UNKNOWN')) FILTER (status = 'Cancelled') AS cancelling_customers
    FROM dated
    WHERE stock_code <> 'UNKNOWN' AND status IN ('Completed', 'Cancelled')
    GROUP BY stock_code
)
