SELECT (customer_id IS NOT NULL)::TINYINT AS has_customer_id, count(*) AS total_rows FROM kept GROUP BY ALL
