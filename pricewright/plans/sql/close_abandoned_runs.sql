WITH own AS (
    SELECT runs.*, greatest(started_at, (SELECT max(logged_at) FROM run_metrics WHERE run_id = runs.run_id)) AS activity
    FROM runs
),
searches AS (SELECT parent_run_id AS run_id, max(activity) AS trial_activity FROM own GROUP BY parent_run_id),
judged AS (
    SELECT
        *,
        greatest(activity, trial_activity) AS last_activity,
        run_status = 'RUNNING' AND last_activity < TIMESTAMP '2021-12-01' AS was_closed
    FROM own LEFT JOIN searches USING (run_id)
)
SELECT
    run_id,
    if(was_closed, 'KILLED', run_status) AS run_status,
    if(was_closed, last_activity, ended_at) AS ended_at,
    last_activity,
    was_closed
FROM judged
