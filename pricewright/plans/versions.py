"""Registering, resolving, auditing and promoting model versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from pricewright.functions.models import is_valid_model, has_required_features
from pricewright.operators.joins import join_skewed
from pricewright.operators.ordering import add_running_minimum
from pricewright.parameters import (
    PRODUCTION,
    SALE_MODEL,
    SCORING_STAGES,
    SCORING_WINDOW,
    STAGING,
    UNSTAGED,
    DateWindow,
)
from pricewright.plans.inputs import HousingData
from pricewright.sources.records import utc_now
from pricewright.sources.schemas import DATE_INPUTS, HOUSE_COLUMNS, SALE_INPUTS
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import Workspace
from pricewright.tracking.logs import FINISHED, with_experiment_name
from pricewright.tracking.registry import ModelRegistry, predict_with_version
from pricewright.tracking.tracker import Tracker

_VERSION_KEY = ["model_name", "model_version"]


def register_model_versions(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Register every finished run's unregistered model as the next version of its experiment's model name.

    The model name is the last segment of the experiment path, and versions are assigned by run start time.
    Operates on a saved copy of the registry and returns all versions, with `is_new` flagging the added ones.
    """
    data = HousingData(spark, data_dir, workspace)
    tracker = data.tracker("model_registry")
    registry = tracker.read("model_registry")

    finished_runs = data.table("runs").filter(col("run_status") == FINISHED)
    unregistered_runs = (
        with_experiment_name(finished_runs, data.table("experiments"), "inner")
        .join(data.table("run_models"), "run_id", "semi")
        .join(registry.select("run_id").distinct(), "run_id", "anti")
        .select(
            substring_index("experiment_name", "/", -1).alias("model_name"),
            "started_at",
            "run_id",
        )
    )
    ranked_runs = add_running_minimum(
        unregistered_runs, ["model_name"], ["started_at", "run_id"]
    )
    max_versions = registry.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    new_versions = materialize(
        join_skewed(
            ranked_runs, max_versions, ["model_name"], spread_by=["run_id"]
        ).select(
            "model_name",
            (coalesce("highest", lit(0)) + col("position")).alias("model_version"),
            lit(UNSTAGED).alias("model_stage"),
            "run_id",
            lit(utc_now().isoformat()).cast("timestamp_ntz").alias("registered_at"),
        )
    )
    tracker.add_versions(new_versions)
    return (
        tracker.read("model_registry")
        .join(
            new_versions.select(*_VERSION_KEY, lit(True).alias("is_new")),
            _VERSION_KEY,
            "left",
        )
        .fillna({"is_new": False})
        .drop("registered_at")
    )


def latest_version_by_stage(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return the version that scoring would load for each model name and scoring stage, including empty stages."""
    return _stage_table(HousingData(spark, data_dir, workspace).table("model_registry"))


def audit_registered_models(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Validate the model of every registered version to catch problems that would fail a scoring run."""
    data = HousingData(spark, data_dir, workspace)
    registry = data.table("model_registry")
    model_finding = (
        when(~is_valid_model(), "unsound")
        .when(~has_required_features(HOUSE_COLUMNS + DATE_INPUTS), "unknown_input")
        .when(isnull("means") | isnull("stds"), "no_scaler")
    )
    # Validate each model before the join to avoid shuffling its weights.
    findings = (
        data.table("run_models")
        .select(
            "run_id",
            model_finding.alias("finding"),
            array_size("weights").alias("weight_count"),
        )
        .join(
            data.table("runs").select("run_id", lit("ok").alias("with_run")),
            "run_id",
            "left",
        )
        .withColumn("finding", coalesce("finding", "with_run", lit("no_run")))
    )
    active_versions = (
        _stage_table(registry).select(*_VERSION_KEY, lit(True).alias("in_use")).dropna()
    )
    return (
        join_skewed(registry, findings, ["run_id"], spread_by=_VERSION_KEY)
        .join(active_versions, _VERSION_KEY, "left")
        .fillna({"finding": "no_model", "in_use": False})
        .select(*_VERSION_KEY, "finding", "weight_count", "in_use")
    )


def promote_staging_model(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = SALE_MODEL,
    window: DateWindow = SCORING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Promote the Staging model if its MSE is lower than the Production model's on the sales both can score.

    Operates on a saved copy of the registry. Returns the model's versions with their stages before and after.
    """
    data = HousingData(spark, data_dir, workspace)
    tracker = data.tracker("model_registry")
    initial_registry = ModelRegistry(
        tracker.read("model_registry"), data.table("run_models")
    )
    models = initial_registry.load_stages(name)

    stages = (STAGING, PRODUCTION)
    errors = data.sale_inputs(window).select(
        [
            (predict_with_version(models.get(stage), SALE_INPUTS) - col("price")).alias(
                stage
            )
            for stage in stages
        ]
    )
    mse = (
        errors.dropna()
        .agg(*(avg(col(stage) ** 2).alias(stage) for stage in stages))
        .first()
    )
    mse_by_version = {
        models[stage].version: mse[stage] for stage in stages if mse[stage] is not None
    }
    if mse_by_version and mse[STAGING] < mse[PRODUCTION]:
        tracker.set_stage(name, models[STAGING].version, PRODUCTION)

    def select_stages(registry: ModelRegistry, alias: str) -> DataFrame:
        return registry.versions_of(name).select(
            "model_version", col("model_stage").alias(alias)
        )

    mse_exprs = [
        when(col("model_version") == version, error)
        for version, error in mse_by_version.items()
    ]
    return (
        select_stages(initial_registry, "stage_before")
        .join(select_stages(tracker.registry(), "stage_after"), "model_version")
        .withColumn("mse", coalesce(*mse_exprs, lit(None).cast("double")))
    )


def stage_model(
    workspace: Workspace, *, version: int, stage: str = STAGING, name: str = SALE_MODEL
) -> DataFrame:
    """Transition a version in the workspace's registry to `stage` and return all versions of the model."""
    tracker = Tracker(workspace)
    tracker.set_stage(name, version, stage)
    return tracker.registry().versions_of(name)


def _stage_table(registry: DataFrame) -> DataFrame:
    def summarize_stage(stage: str) -> Column:
        version = when(col("model_stage") == stage, col("model_version"))
        return struct(
            lit(stage).alias("model_stage"),
            count(version).alias("versions"),
            F.max(version).alias("model_version"),
            max_by("run_id", version).alias("run_id"),
        )

    summaries = registry.groupBy("model_name").agg(
        array(*map(summarize_stage, SCORING_STAGES)).alias("stages")
    )
    return summaries.select("model_name", inline("stages"))
