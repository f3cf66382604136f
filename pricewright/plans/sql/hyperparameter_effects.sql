-- uses: trials
SELECT
    optimizer,
    floor(ln(learning_rate))::INT AS rate_band,
    count(*) AS trials,
    count(*) FILTER (trial_status = 'fail') AS failed_trials,
    min(test_loss) AS best_loss,
    median(test_loss) AS median_loss
FROM trials
WHERE trial_status <> 'running' AND optimizer IS NOT NULL AND learning_rate IS NOT NULL
GROUP BY ALL
