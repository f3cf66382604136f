-- uses: param_numbers
SELECT
    r.run_id, parent_run_id, started_at,
    CASE WHEN a.number IN (FROM range(10, 31)) THEN a.number::INT END AS dense_l1,
    CASE WHEN b.number IN (FROM range(10, 31)) THEN b.number::INT END AS dense_l2,
    CASE WHEN l.number > 0 THEN l.number END AS learning_rate,
    CASE
        WHEN lower(trim(o.param_value, ' ')) IN ('0', 'adadelta') THEN 'Adadelta'
        WHEN lower(trim(o.param_value, ' ')) IN ('1', 'adam') THEN 'Adam'
    END AS optimizer,
    CASE
        WHEN run_status = 'RUNNING' THEN 'running'
        WHEN run_status = 'FINISHED' AND e.number IS NOT NULL THEN 'ok'
        ELSE 'fail'
    END AS trial_status,
    CASE WHEN trial_status = 'ok' THEN e.number END AS test_loss
FROM runs r
LEFT JOIN param_numbers a ON a.run_id = r.run_id AND a.param_name = 'dense_l1'
LEFT JOIN param_numbers b ON b.run_id = r.run_id AND b.param_name = 'dense_l2'
LEFT JOIN param_numbers l ON l.run_id = r.run_id AND l.param_name = 'learning_rate'
LEFT JOIN param_numbers o ON o.run_id = r.run_id AND o.param_name = 'optimizer'
LEFT JOIN param_numbers e ON e.run_id = r.run_id AND e.param_name = 'eval_result'
WHERE parent_run_id IS NOT NULL
