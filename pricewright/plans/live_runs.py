"""Live monitoring of training runs and cleanup of abandoned runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, when

from pricewright.learning.checkpoints import TrainingStep
from pricewright.learning.shards import ShardedExamples
from pricewright.learning.training import NetworkSettings, Schedule, fit_network
from pricewright.operators.splits import TRAIN, VALIDATION
from pricewright.parameters import DEFAULT_SEED, EXPERIMENT, TRAINING_WINDOW, DateWindow
from pricewright.plans.inputs import HousingData, materialize_examples
from pricewright.plans.priced_rows import LabeledDataset, build_fit_params
from pricewright.session import run_concurrently
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import Workspace
from pricewright.tracking.logs import RUNNING
from pricewright.tracking.tracker import Run, Tracker

ABANDONED_BEFORE = datetime(2021, 12, 1)

_PARAM_TYPES = {
    "dense_l1": int,
    "dense_l2": int,
    "optimizer": str,
    "learning_rate": float,
    "train_rows": int,
}
_RUN_SNAPSHOT_SCHEMA = (
    "fit_no int, epoch_no int, run_status string, dense_l1 int, dense_l2 int, optimizer string, learning_rate double, "
    "loss double, mse double, val_loss double, val_mse double, train_rows bigint, saved_runs bigint"
)


@dataclass(frozen=True)
class MonitoredTraining:
    """Fits networks on the same sales and snapshots each run from the tracking tables after every write."""

    tracker: Tracker
    examples: ShardedExamples
    seed: int
    schedule: Schedule
    _fits: list[list[dict]] = field(default_factory=list)

    @classmethod
    @contextmanager
    def on_sales(
        cls, source: HousingData, window: DateWindow, seed: int, schedule: Schedule
    ) -> Iterator[MonitoredTraining]:
        tracker = source.tracker("experiments", "runs", "run_params", "run_metrics")
        sales = materialize_examples(source.complete_sales(window))
        dataset = LabeledDataset.prepare(
            sales, "sale_id", SALE_INPUTS, [VALIDATION], seed
        )
        with dataset.sharded(schedule.shard_rows) as examples:
            yield cls(tracker, examples, seed, schedule)

    def fit(
        self,
        settings: NetworkSettings,
        on_snapshot: Callable[[dict], None] | None = None,
    ) -> None:
        """Train a new network as a run. `on_snapshot` receives each epoch's snapshot and may raise to fail the run."""
        params = build_fit_params(
            settings, self.schedule, train_rows=self.examples.counts[TRAIN]
        )
        run = Run(self.tracker.experiment(EXPERIMENT), params)
        snapshots = []
        self._fits.append(snapshots)

        def save_and_snapshot(epoch: TrainingStep) -> None:
            run.add_epoch(epoch)
            run_log.save()
            snapshots.append(read_run_snapshot(self.tracker, run.run_id))
            if on_snapshot:
                on_snapshot(snapshots[-1])

        learner = settings.new_learner(len(SALE_INPUTS), self.seed)
        try:
            with self.tracker.running(run) as run_log:
                snapshots.append(read_run_snapshot(self.tracker, run.run_id))
                fit = fit_network(
                    self.examples,
                    learner,
                    self.seed,
                    self.schedule,
                    on_epoch=save_and_snapshot,
                    look_ahead=False,
                )
                run.model = fit.model
        finally:
            snapshots.append(read_run_snapshot(self.tracker, run.run_id))

    def readings(self) -> DataFrame:
        rows = (
            snapshot | {"fit_no": fit_no}
            for fit_no, snapshots in enumerate(self._fits, 1)
            for snapshot in snapshots
        )
        return create_dataframe(self.tracker.spark, rows, _RUN_SNAPSHOT_SCHEMA)


def train_with_live_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train the seven-feature network, saving each epoch before the next starts, and return the run snapshots.

    Snapshots are read from the saved tracking tables before the first epoch, after each epoch and after the run ends.
    """
    with MonitoredTraining.on_sales(
        HousingData(spark, data_dir, workspace), window, seed, schedule
    ) as training:
        training.fit(settings)
    return training.readings()


def read_run_snapshot(tracker: Tracker, run_id: str) -> dict:
    """Return a run's currently saved status, settings and latest losses, plus the total number of saved runs."""
    is_target_run = col("run_id") == run_id
    status = F.max(when(is_target_run, col("run_status"))).alias("run_status")
    run_summary = tracker.read("runs").agg(count("*").alias("saved_runs"), status)
    params = tracker.read("run_params").filter(
        is_target_run & col("param_name").isin(*_PARAM_TYPES)
    )
    metrics = tracker.read("run_metrics").filter(is_target_run)
    (summary_row,), params, metrics = run_concurrently(
        tracker.spark, run_summary.collect, params.collect, metrics.collect
    )

    epoch_no = max((metric.epoch_no for metric in metrics), default=0)
    losses = {
        metric.metric_name: metric.metric_value
        for metric in metrics
        if metric.epoch_no == epoch_no
    }
    settings = {
        param.param_name: _PARAM_TYPES[param.param_name](param.param_value)
        for param in params
    }
    return summary_row.asDict() | settings | losses | {"epoch_no": epoch_no}


def close_abandoned_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = ABANDONED_BEFORE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Mark RUNNING runs as KILLED if their last activity was before `cutoff` (UTC).

    Activity covers the start times and logged metrics of a run and its child trials. Updates a saved
    copy of the runs table and returns all runs with their `last_activity` and whether this call closed them.
    """
    source = HousingData(spark, data_dir, workspace)
    tracker = source.tracker("runs")
    last_logged = (
        source.table("run_metrics")
        .groupBy("run_id")
        .agg(F.max("logged_at").alias("logged_at"))
    )
    runs = tracker.read("runs").join(last_logged, "run_id", "left")
    # Emit each run's activity under both its own ID and its parent's, so the metrics table is scanned only once.
    run_activity = runs.select(
        greatest("started_at", "logged_at").alias("activity"),
        expr(
            "stack(2, run_id, run_status, parent_run_id, NULL) AS (run_id, run_status)"
        ),
    )
    is_stale = F.max("activity") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    was_closed = ((count_if(col("run_status") == RUNNING) > 0) & is_stale).alias(
        "was_closed"
    )
    activity_summary = materialize(
        run_activity.groupBy("run_id").agg(
            F.max("activity").alias("last_activity"), was_closed
        )
    )
    abandoned_runs = activity_summary.filter("was_closed").select(
        "run_id", "last_activity"
    )
    if not abandoned_runs.isEmpty():
        tracker.mark_killed(abandoned_runs)
    return (
        tracker.read("runs")
        .select("run_id", "run_status", "ended_at")
        .join(activity_summary, "run_id")
    )
