SELECT count(*) AS negative_non_cancelled FROM negative_lines
