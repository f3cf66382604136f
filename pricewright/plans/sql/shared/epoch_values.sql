-- One value per run, metric and epoch, with its place in the curve and whether it beats all before it.
WITH latest AS (
    FROM run_metrics QUALIFY logged_at = max(logged_at) OVER (PARTITION BY run_id, metric_name, epoch_no)
),
settled AS (
    SELECT run_id, metric_name, epoch_no, min(metric_value) FILTER (isfinite(metric_value)) AS value
    FROM latest
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER earlier + 1 AS place,
    coalesce(value < coalesce(min(value) OVER earlier, 'inf'::DOUBLE), false) AS improves
FROM settled
WINDOW earlier AS (PARTITION BY run_id, metric_name ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
