-- uses: trials
SELECT
    parent_run_id,
    row_number() OVER search AS trial_no,
    run_id,
    test_loss,
    min(test_loss) OVER search AS best_so_far,
    best_so_far IS DISTINCT FROM min(test_loss) OVER (search ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS improved
FROM trials
WINDOW search AS (PARTITION BY parent_run_id ORDER BY started_at, run_id)
