SELECT * FROM layer_totals
