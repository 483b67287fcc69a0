SELECT customer_status, count(*) AS row_count, (SELECT count(*) FROM negative_lines) AS negative_non_cancelled
FROM negative_lines
GROUP BY customer_status
