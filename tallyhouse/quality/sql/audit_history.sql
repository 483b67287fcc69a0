SELECT
    *,
    rank() OVER (ORDER BY executed_at DESC, audit_id DESC) AS position,
    (source_rows::HUGEINT - output_rows = rows_removed) IS TRUE AS adds_up,
    source_rows - lag(source_rows) OVER (PARTITION BY etl_step ORDER BY executed_at, audit_id) AS source_change
FROM etl_audit_log
