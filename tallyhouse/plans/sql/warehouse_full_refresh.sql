SELECT
    (SELECT ifnull(max(audit_id), 0) FROM etl_audit_log) + step_no AS audit_id,
    etl_step, source_rows, output_rows, source_rows - output_rows AS rows_removed
FROM (
    SELECT 1, 'Create cleaned_lines', count(*), count(*) FILTER (copy_no = 1) FROM copies
    UNION ALL SELECT 2, 'Removed "Adjustment" from net_revenue', count(*), count(*) FROM kept
    UNION ALL SELECT 3, 'Create star schema and fact_sales', count(*), count(invoice_date) FROM kept
) AS steps (step_no, etl_step, source_rows, output_rows)
