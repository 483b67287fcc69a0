SELECT customer_status, count(*) AS row_count FROM negative_lines GROUP BY ALL
