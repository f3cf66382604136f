-- uses: param_numbers
WITH entrants AS (
    SELECT rtrim(experiment_name, '/') AS experiment_name, run_id, started_at, number AS eval_result
    FROM runs JOIN experiments USING (experiment_id) JOIN param_numbers USING (run_id)
    WHERE run_status = 'FINISHED' AND param_name = 'eval_result' AND number IS NOT NULL
)
SELECT
    experiment_name,
    row_number() OVER (PARTITION BY experiment_name ORDER BY eval_result, started_at, run_id)::INT AS place,
    run_id,
    eval_result,
    count(*) OVER (PARTITION BY experiment_name) AS candidates
FROM entrants
QUALIFY place <= 3
