-- uses: sound_models
SELECT
    model_name,
    model_version,
    CASE
        WHEN m.run_id IS NULL THEN 'no_model'
        WHEN m.run_id NOT IN (SELECT run_id FROM sound_models) THEN 'unsound'
        WHEN NOT list_has_all(
            ['med_inc', 'house_age', 'ave_rooms', 'ave_bedrms', 'population', 'ave_occup', 'latitude', 'longitude',
             'month', 'day_of_year'],
            features
        ) THEN 'unknown_input'
        WHEN means IS NULL OR stds IS NULL THEN 'no_scaler'
        WHEN v.run_id NOT IN (SELECT run_id FROM runs) THEN 'no_run'
        ELSE 'ok'
    END AS finding,
    len(weights)::INT AS weight_count,
    model_stage IN ('None', 'Staging', 'Production')
        AND model_version = max(model_version) OVER (PARTITION BY model_name, model_stage) AS in_use
FROM model_registry v LEFT JOIN run_models m ON m.run_id = v.run_id
