WITH slots AS (SELECT DISTINCT model_name, unnest(['None', 'Staging', 'Production']) AS model_stage FROM model_registry)
SELECT
    model_name, model_stage,
    count(model_version) AS versions, max(model_version) AS model_version, arg_max(run_id, model_version) AS run_id
FROM slots LEFT JOIN model_registry USING (model_name, model_stage)
GROUP BY ALL
