WITH waiting AS (
    SELECT string_split(rtrim(experiment_name, '/'), '/')[-1] AS model_name, run_id, started_at
    FROM runs
    JOIN experiments USING (experiment_id)
    SEMI JOIN run_models USING (run_id)
    ANTI JOIN model_registry USING (run_id)
    WHERE run_status = 'FINISHED'
)
SELECT model_name, model_version, model_stage, run_id, false AS is_new FROM model_registry
UNION ALL
SELECT
    model_name,
    coalesce((SELECT max(model_version) FROM model_registry v WHERE v.model_name = waiting.model_name), 0)
        + row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id),
    'None', run_id, true
FROM waiting
