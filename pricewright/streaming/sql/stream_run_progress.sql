-- uses: epoch_values
SELECT
    run_id,
    max(epoch_no) AS last_epoch,
    last(value ORDER BY epoch_no) AS last_loss,
    first(epoch_no ORDER BY value, epoch_no) FILTER (value IS NOT NULL) AS best_epoch,
    min(value) AS best_loss,
    CASE
        WHEN last_loss IS NULL THEN 'diverged'
        WHEN max(place) - first(place ORDER BY value, epoch_no) >= 3 THEN 'stalled'
        ELSE 'improving'
    END AS health
FROM epoch_values
WHERE metric_name = 'loss'
GROUP BY run_id
