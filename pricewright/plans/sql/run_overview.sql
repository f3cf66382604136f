-- uses: param_numbers, epoch_values
WITH curves AS (
    SELECT
        run_id,
        count(*) FILTER (metric_name = 'loss') AS epochs,
        last(value ORDER BY epoch_no) FILTER (metric_name = 'loss') AS last_loss,
        last(value ORDER BY epoch_no) FILTER (metric_name = 'val_loss') AS last_val_loss
    FROM epoch_values
    GROUP BY ALL
)
SELECT
    r.run_id,
    rtrim(experiment_name, '/') AS experiment_name,
    run_status,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    (SELECT number FROM param_numbers p WHERE p.run_id = r.run_id AND param_name = 'eval_result') AS eval_result,
    coalesce(epochs, 0) AS epochs,
    last_loss,
    last_val_loss,
    r.run_id IN (SELECT run_id FROM run_models) AS has_model,
    (SELECT count(*) FROM model_registry v WHERE v.run_id = r.run_id) AS versions
FROM runs r
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN curves USING (run_id)
