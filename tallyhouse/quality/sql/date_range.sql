SELECT earliest_transaction, latest_transaction FROM raw_profile
