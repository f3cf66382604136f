-- uses: epoch_values
WITH marked AS (
    SELECT
        *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY epoch_no ROWS 2 PRECEDING) = 3 AS stops
    FROM epoch_values
    WHERE metric_name = 'loss'
),
stopped AS (SELECT *, min(epoch_no) FILTER (stops) OVER (PARTITION BY run_id) AS stop_epoch FROM marked)
SELECT
    run_id,
    count(*) AS epochs_logged,
    stop_epoch,
    max(epoch_no) FILTER (improves AND coalesce(epoch_no < stop_epoch, true)) AS best_epoch,
    min(value) FILTER (improves AND coalesce(epoch_no < stop_epoch, true)) AS best_loss,
    count(*) FILTER (epoch_no > stop_epoch) AS epochs_saved
FROM stopped
GROUP BY run_id, stop_epoch
