-- The staged rows that survive cleaning, in their own spelling, with the money measures.
SELECT
    *,
    amount AS transaction_value,
    if(transaction_status = 'Completed', amount, 0) AS completed_revenue,
    if(transaction_status = 'Cancelled', abs(amount), 0) AS cancelled_value,
    if(transaction_status = 'Adjustment', abs(amount), 0) AS adjustment_value,
    net AS net_revenue
FROM copies
WHERE copy_no = 1
