SELECT completed_rows, cancelled_rows, adjustment_rows, review_rows, analytics_rows AS total_rows FROM layer_totals
