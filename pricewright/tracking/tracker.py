"""Write experiments, runs and model versions to the tracking tables that the reports read."""

from __future__ import annotations

import secrets
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nvl2, when

from pricewright.errors import ModelUnavailableError
from pricewright.learning.checkpoints import (
    SECONDS_BETWEEN_WRITES,
    CheckpointStore,
    TrainingStep,
)
from pricewright.learning.model import Model
from pricewright.operators.joins import join_skewed
from pricewright.operators.keys import require_valid_key
from pricewright.parameters import ARCHIVED, PRODUCTION, UNSTAGED, check_stage
from pricewright.session import run_concurrently
from pricewright.sources.records import empty_table, create_dataframe, utc_now
from pricewright.sources.schemas import SCHEMAS
from pricewright.sources.scratch import materialized
from pricewright.sources.workspace import TRACKING, Table, Workspace
from pricewright.tracking.logs import FAILED, FINISHED, KILLED, RUNNING, experiment_name
from pricewright.tracking.registry import ModelRegistry

RUN_DETAIL_TABLES = ("run_params", "run_metrics", "run_models")
TRACKING_TABLES = ("experiments", "runs", *RUN_DETAIL_TABLES, "model_registry")
RUN_ARTIFACT_TABLES = ("run_predictions", "run_checkpoints")

# Runs that start together share a partition of `runs`, so ending them overwrites only that partition.
LOG_BATCH, ADOPTED = "log_batch", "adopted"


class Metric(NamedTuple):
    metric_name: str
    epoch_no: int
    metric_value: float | None


@dataclass
class Run:
    """A run and the data to log for it. The start time defaults to creation time; `status` is its final status."""

    experiment_id: int
    params: dict[str, Any] = field(default_factory=dict)
    metrics: list[Metric] = field(default_factory=list)
    epochs: int | None = None
    model: Model | None = None
    parent_run_id: str | None = None
    init_run_id: str | None = None
    status: str = FINISHED
    run_id: str = field(default_factory=lambda: uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)

    def add_epoch(self, epoch: TrainingStep) -> None:
        """Record an epoch's losses. They are mean squared errors, so they are also logged as `mse` and `val_mse`."""
        losses = {
            "loss": epoch.loss,
            "mse": epoch.loss,
            "val_loss": epoch.val_loss,
            "val_mse": epoch.val_loss,
        }
        self.metrics += [
            Metric(name, epoch.number, value)
            for name, value in losses.items()
            if value is not None
        ]
        self.epochs = epoch.number


class RunLog:
    """Persists a batch of runs incrementally, writing each parameter and metric once."""

    def __init__(self, tracker: Tracker, runs: Sequence[Run]):
        self.tracker = tracker
        self.runs = runs
        self._saved: set[tuple] = set()
        self._last_write = time.monotonic()

    def add_epoch(self, epoch: TrainingStep) -> None:
        """Record an epoch and save if a write is due. The batch must contain exactly one run."""
        (run,) = self.runs
        run.add_epoch(epoch)
        self.save_if_due()

    def save_if_due(self) -> None:
        """Save only if the write interval has elapsed, so that fast epochs are batched into one write."""
        if time.monotonic() - self._last_write >= SECONDS_BETWEEN_WRITES:
            self.save()

    def save(self) -> None:
        now = utc_now()
        params = {
            (run.run_id, name): {
                "run_id": run.run_id,
                "param_name": name,
                "param_value": str(value),
            }
            for run in self.runs
            for name, value in run.params.items()
            if value is not None
        }
        metrics = {
            (run.run_id, index): {
                "run_id": run.run_id,
                **metric._asdict(),
                "logged_at": now,
            }
            for run in self.runs
            for index, metric in enumerate(run.metrics)
        }
        writes = partial(self._append_new, "run_params", params), partial(
            self._append_new, "run_metrics", metrics
        )
        run_concurrently(self.tracker.spark, *writes)
        self._last_write = time.monotonic()

    def start(self) -> None:
        run_concurrently(
            self.tracker.spark, partial(self._list_runs, RUNNING, None), self.save
        )

    def end(self) -> None:
        """End each run with its own status. `runs` is written last, so a run marked as ended has all its data."""
        for run in self.runs:
            run.params.setdefault("epochs", run.epochs)
        models = {
            (run.run_id,): {"run_id": run.run_id, **run.model.to_record()}
            for run in self.runs
            if run.model
        }
        run_concurrently(
            self.tracker.spark,
            partial(self._append_new, "run_models", models),
            self.save,
        )
        self._list_runs(None, utc_now())

    def fail(self) -> None:
        """Mark all runs as FAILED, saving their parameters and metrics but not their models."""
        self.save()
        self._list_runs(FAILED, utc_now())

    def _append_new(
        self, table_name: str, records: Mapping[tuple, Mapping[str, Any]]
    ) -> None:
        if new_records := [
            record for key, record in records.items() if key not in self._saved
        ]:
            self.tracker.append(table_name, new_records)
            self._saved.update(records)

    def _list_runs(self, status: str | None, ended_at: datetime | None) -> None:
        records = (
            vars(run) | {"run_status": status or run.status, "ended_at": ended_at}
            for run in self.runs
        )
        runs_df = create_dataframe(
            self.tracker.spark, records, SCHEMAS["runs"]
        ).withColumn(LOG_BATCH, lit(self.runs[0].run_id))
        self.tracker.table("runs").replace_partitions(runs_df, [LOG_BATCH])


class Tracker:
    """Reads and writes a workspace's tracking tables. As with all tables, concurrent writers are not supported."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark

    def table(self, name: str) -> Table:
        return self.workspace.table(TRACKING, name)

    def read(self, name: str) -> DataFrame:
        """Read one of `TRACKING_TABLES`, returning an empty DataFrame if it does not exist yet."""
        table = self.table(name)
        return (
            table.read().drop(LOG_BATCH)
            if table.exists()
            else empty_table(self.spark, name)
        )

    def append(self, name: str, records: Sequence[Mapping[str, Any]]) -> None:
        self.table(name).append(create_dataframe(self.spark, records, SCHEMAS[name]))

    def adopt(self, source_tables: Mapping[str, DataFrame]) -> None:
        """Initialize the tracking tables from existing data, skipping any that the workspace already has."""

        def copy_table(name: str, df: DataFrame) -> None:
            partition_columns = {LOG_BATCH: lit(ADOPTED)} if name == "runs" else {}
            self.table(name).create_if_absent(
                df.withColumns(partition_columns), list(partition_columns)
            )

        run_concurrently(
            self.spark,
            *(partial(copy_table, name, df) for name, df in source_tables.items()),
        )

    def experiment(self, name: str) -> int:
        """Return the ID of the oldest experiment with this name, creating one if none exists."""
        matching_df = self.read("experiments").filter(
            experiment_name() == name.rstrip("/")
        )
        if oldest := matching_df.orderBy("created_at", "experiment_id").first():
            return oldest.experiment_id
        # Use a random ID: a sequential one could collide with experiment IDs in runs that are imported later.
        new_id = secrets.randbits(53)
        self.append(
            "experiments",
            [
                {
                    "experiment_id": new_id,
                    "experiment_name": name,
                    "created_at": utc_now(),
                }
            ],
        )
        return new_id

    @contextmanager
    def running(self, *runs: Run) -> Iterator[RunLog]:
        """Log the runs as RUNNING with their current parameters, then end them on exit (as FAILED on error)."""
        run_log = RunLog(self, runs)
        run_log.start()
        try:
            yield run_log
        except BaseException:
            run_log.fail()
            raise
        run_log.end()

    def log(self, *runs: Run) -> None:
        """Save runs that have already ended."""
        RunLog(self, runs).end()

    def has_finished(self, run_id: str) -> bool:
        return (
            not self.read("runs")
            .filter((col("run_id") == run_id) & (col("run_status") == FINISHED))
            .isEmpty()
        )

    def mark_killed(self, end_times_df: DataFrame) -> None:
        """Mark runs as KILLED and set `ended_at`. `end_times_df` must have one (`run_id`, end time) row per run."""
        runs = self.table("runs").read()
        killed_at = col("killed_at")
        updated_df = runs.join(
            end_times_df.toDF("run_id", "killed_at"), "run_id", "left"
        ).withColumns(
            {
                "run_status": nvl2(killed_at, lit(KILLED), "run_status"),
                "ended_at": coalesce(killed_at, "ended_at"),
            }
        )
        self.table("runs").rewrite(
            updated_df.select(runs.columns).hint("rebalance", LOG_BATCH)
        )

    def log_predictions(self, run_id: str, predictions_df: DataFrame) -> DataFrame:
        """Store a run's holdout predictions, renaming the three columns to `row_id`, `observed` and `predicted`."""
        table = self.table("run_predictions")
        table.append(
            predictions_df.toDF("row_id", "observed", "predicted").withColumn(
                "run_id", lit(run_id)
            )
        )
        return table.read().filter(col("run_id") == run_id)

    def checkpoints(self, run_id: str) -> CheckpointStore:
        return CheckpointStore(self.table("run_checkpoints"), run_id)

    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.read("model_registry"), self.read("run_models"))

    def register(self, name: str, run_id: str, stage: str = UNSTAGED) -> int:
        """Register a run's model as the next version of `name`, or return its version if already registered."""
        run_version = when(col("run_id") == run_id, col("model_version"))
        existing_version, latest_version = (
            self.registry()
            .versions_of(name)
            .agg(F.max(run_version), F.max("model_version"))
            .first()
        )
        if existing_version is not None:
            return existing_version
        version = 1 if latest_version is None else latest_version + 1
        record = {
            "model_name": name,
            "model_version": version,
            "model_stage": stage,
            "run_id": run_id,
        }
        self.add_versions(
            create_dataframe(
                self.spark,
                [record | {"registered_at": utc_now()}],
                SCHEMAS["model_registry"],
            )
        )
        return version

    def add_versions(self, versions_df: DataFrame) -> None:
        """Append registry rows after validating that (`model_name`, `model_version`) stays unique."""
        registry = self.table("model_registry")
        combined_df = self.read("model_registry").unionByName(versions_df)
        require_valid_key(combined_df, ["model_name", "model_version"], registry.name)
        registry.append(versions_df)

    def set_stage(self, name: str, version: int, stage: str) -> None:
        """Set a model version's stage. Promoting to Production archives the model's other Production versions."""
        if stage != ARCHIVED:
            check_stage(stage)
        versions_df = self.read("model_registry")
        matches_name = col("model_name") == name
        is_target = matches_name & (col("model_version") == version)
        if versions_df.filter(is_target).isEmpty():
            raise ModelUnavailableError(f"{name!r} has no version numbered {version}")
        should_archive = (
            matches_name & (col("model_stage") == PRODUCTION) & lit(stage == PRODUCTION)
        )
        new_stage = (
            when(is_target, stage)
            .when(should_archive, ARCHIVED)
            .otherwise(col("model_stage"))
        )
        self.table("model_registry").replace(
            versions_df.withColumn("model_stage", new_stage)
        )

    def delete_model(self, name: str) -> None:
        """Delete all versions of a registered model. This is a no-op if the model does not exist."""
        versions_df = self.read("model_registry")
        if not versions_df.filter(col("model_name") == name).isEmpty():
            self.table("model_registry").replace(
                versions_df.filter(col("model_name") != name)
            )

    def delete_experiment(self, name: str) -> None:
        """Delete all experiments with this name, cascading to their runs, run details and artifacts.

        Child rows are deleted before their parents, so an interrupted deletion can be retried.
        """
        experiments_df = self.read("experiments")
        runs = self.read("runs")
        matches_name = experiment_name() == name.rstrip("/")
        experiment_ids_df = experiments_df.filter(matches_name).select("experiment_id")
        if experiment_ids_df.isEmpty():
            return
        runs_to_delete_df = join_skewed(
            runs, experiment_ids_df, ["experiment_id"], "semi", spread_by=["run_id"]
        )
        with materialized(runs_to_delete_df.select("run_id")) as run_ids_df:
            child_tables = (*RUN_DETAIL_TABLES, *RUN_ARTIFACT_TABLES)
            run_concurrently(
                self.spark,
                *(
                    partial(self._delete_matching, table, run_ids_df)
                    for table in child_tables
                ),
            )
        self._delete_matching("runs", experiment_ids_df)
        self.table("experiments").replace(experiments_df.filter(~matches_name))

    def _delete_matching(self, name: str, keys_df: DataFrame) -> None:
        table = self.table(name)
        if table.exists():
            df = table.read()
            table.rewrite(
                join_skewed(
                    df, keys_df, keys_df.columns, "anti", spread_by=df.columns
                ).select(df.columns)
            )
