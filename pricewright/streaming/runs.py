"""Progress monitoring for training runs, based on the streaming metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, max_by, when

from pricewright.learning.training import PATIENCE
from pricewright.operators.joins import join_skewed, prune_dimension
from pricewright.operators.upserts import KeyedTable
from pricewright.plans.inputs import HousingData
from pricewright.sources.records import empty_table
from pricewright.sources.scratch import materialized
from pricewright.sources.workspace import TRACKING, Workspace
from pricewright.streaming.batches import FILES_PER_BATCH, process_available_files
from pricewright.tracking.logs import loss_curves


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Track each run's latest and best loss as the metric log grows, and flag stalled or diverged runs.

    A late entry can revise any epoch, including the best, so all losses are retained, partitioned by the batch
    in which their run first appeared. Each batch appends its losses and re-aggregates only the affected runs.
    Partition pruning avoids rereading runs that ended long ago. Duplicates do not affect the result.
    """
    data = HousingData(spark, data_dir)
    workspace = workspace or Workspace.isolated(spark)
    loss_table = workspace.table(TRACKING, "arrived_losses")
    progress = KeyedTable(workspace.table(TRACKING, "run_progress"))
    if not progress.table.exists():
        loss_table.drop()
        empty_progress = run_progress(empty_table(spark, "run_metrics"))
        progress.create(
            empty_progress.withColumn("first_batch", lit(0).cast("bigint")),
            ["run_id"],
            layered=True,
        )

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        new_losses = batch_df.filter(col("metric_name") == "loss")
        salt_columns = ["epoch_no", "logged_at"]
        # All stored rows for a run share the same `first_batch`, so there is no need to select the latest.
        known_runs = prune_dimension(
            progress.table.read().select("run_id", "first_batch"),
            new_losses,
            ["run_id"],
        )
        first_batch = coalesce(F.min("first_batch"), lit(batch_id)).alias("first_batch")
        batch_runs = (
            new_losses.select("run_id").distinct().join(known_runs, "run_id", "left")
        )
        with materialized(
            batch_runs.groupBy("run_id").agg(first_batch)
        ) as affected_runs:
            losses_to_append = join_skewed(
                new_losses, affected_runs, ["run_id"], "inner", spread_by=salt_columns
            )
            loss_table.append(
                losses_to_append.hint("rebalance", "first_batch"),
                partition_by=["first_batch"],
            )
            pruned_losses = loss_table.read().filter(
                col("first_batch").isin(
                    affected_runs.agg(collect_set("first_batch")).first()[0]
                )
            )
            affected_losses = join_skewed(
                pruned_losses,
                affected_runs.select("run_id"),
                ["run_id"],
                "semi",
                spread_by=salt_columns,
            )
            progress.upsert(run_progress(affected_losses).join(affected_runs, "run_id"))

    process_available_files(
        data, "run_metrics", progress.table, update_progress, files_per_batch
    )
    return progress.read().drop("first_batch")


def run_progress(run_metrics: DataFrame) -> DataFrame:
    """Return each run's last and best epochs, their losses, and the run's `health`."""
    best_position = when(col("improves"), col("position"))
    last_loss = max_by("loss", "epoch_no")
    health = (
        when(last_loss.isNull(), "diverged")
        .when(count("*") - F.max(best_position) >= PATIENCE, "stalled")
        .otherwise("improving")
    )
    return (
        loss_curves(run_metrics)
        .groupBy("run_id")
        .agg(
            F.max("epoch_no").alias("last_epoch"),
            last_loss.alias("last_loss"),
            max_by("epoch_no", best_position).alias("best_epoch"),
            F.min("loss").alias("best_loss"),
            health.alias("health"),
        )
    )
