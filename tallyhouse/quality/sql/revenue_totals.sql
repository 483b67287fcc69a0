SELECT COLUMNS('_(value|revenue)$') FROM layer_totals
