SELECT duplicate_rows, duplicate_percentage FROM raw_profile
