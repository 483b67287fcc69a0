WITH named AS (
    SELECT *, CASE
        WHEN etl_step = 'Create cleaned_lines' THEN 'Create cleaned_lines'
        WHEN etl_step IN ('Create analytics_lines', 'Removed "Adjustment" from net_revenue') THEN 'Create analytics_lines'
        WHEN etl_step IN ('Create fact_sales', 'Create star schema and fact_sales') THEN 'Create fact_sales'
    END AS step_name
    FROM etl_audit_log
),
numbered AS (
    SELECT *, count(*) FILTER (step_name = 'Create cleaned_lines') OVER (ORDER BY executed_at, audit_id) AS run_no
    FROM named
    WHERE step_name IS NOT NULL
),
runs AS (
    SELECT
        first(audit_id ORDER BY executed_at, audit_id) AS audit_id, min(executed_at) AS started_at,
        max(executed_at) AS last_logged_at, list(step_name) AS logged
    FROM numbered
    WHERE run_no > 0
    GROUP BY run_no
)
SELECT
    * EXCLUDE (logged),
    [step FOR step IN ['Create analytics_lines', 'Create fact_sales'] IF step NOT IN logged] AS missing_steps
FROM runs
WHERE len(list_distinct(logged)) < 3
