SELECT model_stage, max(model_version) AS model_version, arg_max(run_id, model_version) AS run_id
FROM model_registry
WHERE model_name = 'housing'
GROUP BY model_stage
