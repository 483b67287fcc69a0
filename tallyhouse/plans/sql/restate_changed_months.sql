SELECT
    date_trunc('month', invoice_date)::DATE AS month_start,
    count(*) AS line_count,
    ifnull(sum(net), 0)::DECIMAL(28, 4) AS net_revenue,
    count(*) FILTER (origin = 'incoming') AS added_lines,
    ifnull(sum(net) FILTER (origin = 'incoming'), 0)::DECIMAL(28, 4) AS net_change,
    CASE added_lines WHEN line_count THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'restated' END AS action
FROM (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM inserted)
WHERE invoice_date IS NOT NULL
GROUP BY 1
