"""Reports on the logged runs and their loss curves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from pricewright.learning.training import PATIENCE
from pricewright.operators.chains import trace_to_roots
from pricewright.parameters import require_positive
from pricewright.plans.inputs import HousingData
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import TRACKING, Workspace
from pricewright.tracking.logs import (
    FINISHED,
    scan_epochs,
    pivot_epoch_metrics,
    get_eval_results,
    loss_curves,
    summarize_runs,
    with_experiment_name,
)

CURVE_METRICS = ("loss", "val_loss", "mse", "val_mse")
# Every (table, column) pair that references a run.
RUN_FOREIGN_KEYS = (
    ("runs", "parent_run_id"),
    ("runs", "init_run_id"),
    ("run_params", "run_id"),
    ("run_metrics", "run_id"),
    ("run_models", "run_id"),
    ("model_registry", "run_id"),
)


def run_overview(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """List every run with its experiment, duration, evaluation result, final losses and model details."""
    data = HousingData(spark, data_dir, workspace)
    metrics = ["loss", "val_loss"]

    def get_last_value(metric: str) -> Column:
        entry = when(
            col(f"{metric}_logged") & isnotnull("epoch_no"), struct("epoch_no", metric)
        )
        return F.max(entry)[metric].alias(f"last_{metric}")

    def summarize_curves(entries: DataFrame, _colocated: bool) -> DataFrame:
        return (
            pivot_epoch_metrics(entries, metrics)
            .groupBy("run_id")
            .agg(
                count_if("loss_logged").alias("epochs"),
                get_last_value("loss"),
                get_last_value("val_loss"),
            )
        )

    curves = summarize_runs(data.table("run_metrics"), metrics, summarize_curves)
    saved_models = data.table("run_models").select(
        "run_id", lit(True).alias("has_model")
    )
    registered_versions = data.table("model_registry").select(
        "run_id", lit(True).alias("registered")
    )
    # Aggregating the union avoids a join, and the tasks that sort the metric log need no memory for the other joins.
    curves_and_versions = (
        curves.unionByName(registered_versions, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("epochs", "last_loss", "last_val_loss")
            ),
            count("registered").alias("versions"),
        )
    )
    duration = (
        (col("ended_at") - col("started_at")).cast("decimal(20, 6)").cast("double")
    )
    return (
        with_experiment_name(data.table("runs"), data.table("experiments"))
        .join(get_eval_results(data.table("run_params")), "run_id", "left")
        .join(curves_and_versions, "run_id", "left")
        .join(saved_models, "run_id", "left")
        .fillna({"epochs": 0, "has_model": False, "versions": 0})
        .select(
            "run_id",
            "experiment_name",
            "run_status",
            duration.alias("duration_seconds"),
            "eval_result",
            "epochs",
            "last_loss",
            "last_val_loss",
            "has_model",
            "versions",
        )
    )


def experiment_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rank the best finished runs of each experiment by their logged test error."""
    data = HousingData(spark, data_dir, workspace)
    finished_runs = data.table("runs").filter(col("run_status") == FINISHED)
    candidates = with_experiment_name(finished_runs, data.table("experiments"), "inner")
    candidates = candidates.join(get_eval_results(data.table("run_params")), "run_id")
    candidates = materialize(
        candidates.select("experiment_name", "run_id", "started_at", "eval_result")
    )

    # Spark applies the rank limit in each task before the shuffle, so a large experiment does not cause skew.
    rank_window = Window.partitionBy("experiment_name").orderBy(
        "eval_result", "started_at", "run_id"
    )
    top_runs = candidates.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    candidate_counts = candidates.groupBy("experiment_name").agg(
        count("*").alias("candidates")
    )
    return top_runs.join(candidate_counts, "experiment_name").select(
        "experiment_name", "place", "run_id", "eval_result", "candidates"
    )


def loss_history(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Pivot the raw metric log to one row per run and epoch, and save it as a table."""
    history = pivot_epoch_metrics(
        HousingData(spark, data_dir, workspace).table("run_metrics"), CURVE_METRICS
    )
    table = (workspace or Workspace.isolated(spark)).table(TRACKING, "loss_history")
    return table.replace(history.select("run_id", "epoch_no", *CURVE_METRICS))


def early_stop_points(
    spark: SparkSession,
    data_dir: str,
    *,
    patience: int = PATIENCE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Simulate early stopping on every logged run and report how many epochs it would have saved.

    A run stops as soon as its loss has not improved for `patience` epochs.
    """
    require_positive(patience=patience)
    stop = when(
        col("waited") == patience, struct("position", "epoch_no", "lowest_so_far")
    )

    def find_stops(entries: DataFrame, colocated: bool) -> DataFrame:
        return (
            loss_curves(entries, colocated)
            .groupBy("run_id")
            .agg(
                count("*").alias("epochs_logged"),
                F.min(stop).alias("stop"),
                F.min("lowest_so_far").alias("lowest"),
            )
        )

    best = when(isnull("stop"), col("lowest")).otherwise(col("stop.lowest_so_far"))
    return summarize_runs(
        HousingData(spark, data_dir, workspace).table("run_metrics"),
        ["loss"],
        find_stops,
    ).select(
        "run_id",
        "epochs_logged",
        col("stop.epoch_no").alias("stop_epoch"),
        best.epoch_no.alias("best_epoch"),
        # Adding zero normalizes -0.0 to 0.0.
        (best.loss + 0.0).alias("best_loss"),
        zeroifnull(col("epochs_logged") - col("stop.position")).alias("epochs_saved"),
    )


def best_checkpoints(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Find each logged run's best checkpoint: the epoch with the lowest validation loss."""
    metric_log = HousingData(spark, data_dir, workspace).table("run_metrics")
    metrics = ["val_loss", "loss"]
    entry = when(isnotnull("val_loss"), struct("val_loss", "epoch_no", "loss"))
    best = F.min("lowest_so_far")

    def summarize_checkpoints(entries: DataFrame, colocated: bool) -> DataFrame:
        return (
            scan_epochs(
                pivot_epoch_metrics(entries, metrics).filter("val_loss_logged"),
                entry,
                colocated,
            )
            .groupBy("run_id")
            .agg(
                count_if("improves").alias("checkpoints"),
                best.epoch_no.alias("best_epoch"),
                best.val_loss.alias("best_val_loss"),
                best.loss.alias("loss_at_best"),
                (count("*") - F.max(when(col("improves"), col("position")))).alias(
                    "epochs_after"
                ),
            )
        )

    return summarize_runs(metric_log, metrics, summarize_checkpoints)


def warm_start_lineage(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Trace each run's warm-start lineage to its root run and sum the epochs along it.

    `origin` is "fresh" if the root run was trained from scratch, "lost" if it was warm-started from
    a run that has been purged, and "cycle" if the lineage contains a cycle.
    """
    data = HousingData(spark, data_dir, workspace)
    losses = data.table("run_metrics").filter(col("metric_name") == "loss")
    epoch_counts = losses.groupBy("run_id").agg(
        count_distinct("epoch_no").alias("weight")
    )
    runs = data.table("runs").join(epoch_counts, "run_id", "left").fillna({"weight": 0})
    lineage = trace_to_roots(
        runs.select(
            col("run_id").alias("node"), col("init_run_id").alias("link"), "weight"
        )
    )
    return lineage.select(
        col("node").alias("run_id"),
        col("weight").alias("own_epochs"),
        col("root").alias("root_run_id"),
        "depth",
        col("total_weight").alias("total_epochs"),
        when(isnull("root"), "cycle")
        .when(col("broken"), "lost")
        .otherwise("fresh")
        .alias("origin"),
    )


def orphaned_run_rows(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Count tracking rows that reference a missing run, such as those orphaned by purges and cleanups.

    Rows are pre-aggregated by run and foreign key, so the join sees only a few rows per run.
    """
    data = HousingData(spark, data_dir, workspace)
    refs = (
        data.table(table).select(
            lit(fk_index).alias("link"), col(column).alias("run_id")
        )
        for fk_index, (table, column) in enumerate(RUN_FOREIGN_KEYS)
    )
    ref_counts = (
        reduce(DataFrame.unionByName, refs)
        .filter(isnotnull("run_id"))
        .groupBy("run_id", "link")
        .count()
    )
    existing_runs = data.table("runs").select("run_id", lit(True).alias("present"))

    def summarize_foreign_key(fk_index: int, table: str, column: str) -> Column:
        row_count = when(col("link") == fk_index, col("count"))
        orphan_count = when(isnull("present"), row_count)
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            zeroifnull(F.sum(row_count)).alias("linked_rows"),
            zeroifnull(F.sum(orphan_count)).alias("orphaned_rows"),
            count(orphan_count).alias("missing_runs"),
        )

    fk_stats = array(
        *(
            summarize_foreign_key(fk_index, *fk)
            for fk_index, fk in enumerate(RUN_FOREIGN_KEYS)
        )
    )
    return (
        ref_counts.join(existing_runs, "run_id", "left")
        .agg(fk_stats.alias("links"))
        .select(inline("links"))
    )
