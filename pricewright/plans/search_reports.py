"""Reports on logged hyperparameter searches. A trial is usable if it finished with a numeric result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    ln,
    struct,
    when,
)

from pricewright.operators.ordering import add_running_minimum
from pricewright.operators.quantiles import exact_medians
from pricewright.plans.inputs import HousingData
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import Workspace
from pricewright.tracking.logs import SETTINGS


def trial_table(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Parse the logged string parameters into one typed row per trial, flagging failed trials."""
    trials = HousingData(spark, data_dir, workspace).trials()
    return trials.select(
        "run_id", "parent_run_id", *SETTINGS, "trial_status", "test_loss"
    )


def best_trial_per_search(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return each search's lowest-loss usable trial and its hyperparameters, breaking ties by earliest start."""
    candidate = when(
        isnotnull("test_loss"), struct("test_loss", "started_at", "run_id", *SETTINGS)
    )
    return (
        HousingData(spark, data_dir, workspace)
        .trials()
        .groupBy("parent_run_id")
        .agg(
            count("*").alias("trials"),
            count("test_loss").alias("usable_trials"),
            F.min(candidate).alias("best"),
        )
        .select(
            "parent_run_id",
            "trials",
            "usable_trials",
            col("best.run_id").alias("best_run_id"),
            col("best.test_loss").alias("best_loss"),
            *(f"best.{name}" for name in SETTINGS),
        )
    )


def search_progress(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Report each search's running minimum loss by trial, to help estimate how many trials are needed."""
    sort_keys = ["started_at", "run_id"]
    trials = (
        HousingData(spark, data_dir, workspace)
        .trials()
        .select("parent_run_id", *sort_keys, "test_loss")
    )
    return add_running_minimum(
        trials, ["parent_run_id"], sort_keys, lowest_of=col("test_loss")
    ).select(
        "parent_run_id",
        col("position").alias("trial_no"),
        "run_id",
        "test_loss",
        col("lowest_so_far").alias("best_so_far"),
        col("improves").alias("improved"),
    )


def hyperparameter_effects(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Summarize trial losses and failures by optimizer and learning-rate bucket, excluding running trials."""
    group_keys = ["optimizer", "rate_band"]
    trials = materialize(
        HousingData(spark, data_dir, workspace)
        .trials()
        .filter(col("trial_status") != "running")
        .select(
            "run_id",
            "optimizer",
            floor(ln("learning_rate")).cast("int").alias("rate_band"),
            "test_loss",
        )
        .dropna(subset=group_keys)
    )
    summary = trials.groupBy(group_keys).agg(
        count("*").alias("trials"),
        count_if(isnull("test_loss")).alias("failed_trials"),
        F.min("test_loss").alias("best_loss"),
    )
    medians = exact_medians(
        trials, group_keys, "test_loss", "run_id"
    ).withColumnRenamed("median", "median_loss")
    return summary.join(medians, group_keys, "left")
