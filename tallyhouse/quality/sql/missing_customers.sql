SELECT missing_customer_ids FROM layer_totals
