SELECT data_quality_flag, count(*) AS total_rows FROM kept GROUP BY ALL
