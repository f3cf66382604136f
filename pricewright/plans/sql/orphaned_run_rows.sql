WITH links(table_name, column_name, run_ids) AS (
    SELECT 'runs', 'parent_run_id', list(parent_run_id) FROM runs
    UNION ALL SELECT 'runs', 'init_run_id', list(init_run_id) FROM runs
    UNION ALL SELECT 'run_params', 'run_id', list(run_id) FROM run_params
    UNION ALL SELECT 'run_metrics', 'run_id', list(run_id) FROM run_metrics
    UNION ALL SELECT 'run_models', 'run_id', list(run_id) FROM run_models
    UNION ALL SELECT 'model_registry', 'run_id', list(run_id) FROM model_registry
),
-- The added null keeps an empty table in the report.
named AS (SELECT table_name, column_name, unnest(list_append(run_ids, NULL)) AS named_run FROM links)
SELECT
    table_name,
    column_name,
    count(named_run) AS linked_rows,
    count(named_run) FILTER (run_id IS NULL) AS orphaned_rows,
    count(DISTINCT named_run) FILTER (run_id IS NULL) AS missing_runs
FROM named LEFT JOIN runs ON named_run = run_id
GROUP BY ALL
