-- One row of counts and rounded totals over the surviving rows.
SELECT
    count(*) AS cleaned_rows,
    count(*) AS analytics_rows,
    count(*) FILTER (transaction_status = 'Completed') AS completed_rows,
    count(*) FILTER (transaction_status = 'Cancelled') AS cancelled_rows,
    count(*) FILTER (transaction_status = 'Adjustment') AS adjustment_rows,
    count(*) FILTER (transaction_status = 'Review') AS review_rows,
    count(customer_id) AS rows_with_customer,
    count(*) - count(customer_id) AS missing_customer_ids,
    sum(COLUMNS(['completed_revenue', 'cancelled_value', 'adjustment_value', 'net_revenue']))::DECIMAL(18, 2)
FROM kept
