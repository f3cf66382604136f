WITH RECURSIVE own AS (
    SELECT r.run_id, init_run_id, count(DISTINCT epoch_no) AS own_epochs
    FROM runs r LEFT JOIN run_metrics m ON m.run_id = r.run_id AND metric_name = 'loss'
    GROUP BY ALL
),
descent AS (
    SELECT
        run_id, run_id AS root_run_id, 0::BIGINT AS depth, own_epochs AS total_epochs,
        if(init_run_id IS NULL, 'fresh', 'lost') AS origin
    FROM own
    WHERE init_run_id IS NULL OR init_run_id NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT own.run_id, root_run_id, depth + 1, total_epochs + own_epochs, origin
    FROM descent JOIN own ON own.init_run_id = descent.run_id
)
SELECT run_id, own_epochs, root_run_id, depth, total_epochs, coalesce(origin, 'cycle') AS origin
FROM own LEFT JOIN descent USING (run_id)
