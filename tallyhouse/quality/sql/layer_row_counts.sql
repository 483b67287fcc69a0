SELECT cleaned_rows, analytics_rows FROM layer_totals
