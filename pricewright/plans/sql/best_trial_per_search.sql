-- uses: trials
WITH sizes AS (SELECT parent_run_id, count(*) AS trials, count(test_loss) AS usable_trials FROM trials GROUP BY ALL),
winners AS (
    FROM trials
    WHERE test_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY test_loss, started_at, run_id) = 1
)
SELECT sizes.*, run_id AS best_run_id, test_loss AS best_loss, dense_l1, dense_l2, learning_rate, optimizer
FROM sizes LEFT JOIN winners USING (parent_run_id)
