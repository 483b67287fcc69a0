SELECT missing_customer_id, missing_description FROM raw_profile
