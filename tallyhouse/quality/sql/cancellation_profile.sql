SELECT cancelled_rows, cancelled_invoices FROM raw_profile
