-- uses: epoch_values
WITH best AS (
    SELECT
        run_id,
        count(*) FILTER (improves) AS checkpoints,
        max(epoch_no) FILTER (improves) AS best_epoch,
        min(value) AS best_val_loss,
        max(place) - max(place) FILTER (improves) AS epochs_after
    FROM epoch_values
    WHERE metric_name = 'val_loss'
    GROUP BY run_id
)
SELECT best.run_id, checkpoints, best_epoch, best_val_loss, value AS loss_at_best, epochs_after
FROM best
LEFT JOIN epoch_values e ON e.run_id = best.run_id AND epoch_no = best_epoch AND metric_name = 'loss'
