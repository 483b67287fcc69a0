SELECT imported_rows AS total_rows, 8 AS total_columns FROM raw_profile
