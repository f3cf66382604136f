"""Point-in-time prediction backfill, using the latest model version available on each sale date."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, get, greatest, lit, when

from pricewright.functions.dates import day_literal, year_month
from pricewright.functions.models import is_valid_model, has_required_features
from pricewright.learning.model import predict_by_model_index
from pricewright.operators.joins import join_skewed
from pricewright.operators.keys import get_latest_per_key
from pricewright.parameters import (
    CALENDAR_YEAR,
    SALE_MODEL,
    DateWindow,
    require_positive,
)
from pricewright.plans.inputs import HousingData
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.workspace import GOLD, Workspace
from pricewright.tracking.milestones import Milestones
from pricewright.tracking.registry import ModelRegistry, ModelVersion

HISTORY_TABLE = "prediction_history"
MONTHS_PER_PASS = 6

_HISTORY_SCHEMA = "sale_id bigint, sale_date date, model_version bigint, predicted_price double, yyyy_mm string"


def backfill_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    through: date = CALENDAR_YEAR.end,
    months_per_pass: int = MONTHS_PER_PASS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Backfill the year's predictions by month, scoring each sale with the latest model as of its sale date.

    Runs up to and including the month of `through`. With a persistent workspace, later calls score only
    the remaining months, unless the sales, houses or models have changed.
    """
    data = HousingData(spark, data_dir, workspace)
    workspace = workspace or Workspace.isolated(spark)
    months = [month for month in CALENDAR_YEAR.months() if month.start <= through]
    backfill_months(data, workspace, months, months_per_pass)
    return workspace.table(GOLD, HISTORY_TABLE).read().drop("yyyy_mm")


def backfill_months(
    data: HousingData,
    workspace: Workspace,
    months: Sequence[DateWindow],
    months_per_pass: int = MONTHS_PER_PASS,
    redo: bool = False,
) -> None:
    """Score the months not yet marked complete, or all given months if `redo` is set.

    Each month overwrites its own partition and is then marked complete. Every pass scans all
    houses, so months are batched; smaller batches lose less work if the job is interrupted.
    """
    require_positive(months_per_pass=months_per_pass)
    table = workspace.table(GOLD, HISTORY_TABLE)
    fingerprint = data.sales_fingerprint("model_registry", "run_models")
    if not (
        table.exists() and (redo or table.properties().get("source") == fingerprint)
    ):
        table.replace(
            create_dataframe(data.spark, [], _HISTORY_SCHEMA),
            ["yyyy_mm"],
            properties={"source": fingerprint},
        )
    milestones = Milestones(workspace, f"backfill of {table.properties()['table_id']}")
    completed = {} if redo else milestones.reached()
    pending = {
        label: month
        for month in months
        if (label := f"{month.start:%Y-%m}") not in completed
    }
    for batch in batched(sorted(pending), months_per_pass):
        scored_df = _score_months(data, [pending[label] for label in batch])
        table.replace_partitions(scored_df.hint("rebalance", "yyyy_mm"), ["yyyy_mm"])
        milestones.record(*batch)


def get_model_version_changes(
    registry: ModelRegistry, model_name: str, window: DateWindow
) -> dict[date, ModelVersion]:
    """Return each successively higher usable model version in the window, keyed and ordered by effective date.

    A version is available from the day after its registration, regardless of stage. It is usable if its
    model is valid and requires only sale inputs. At most one version per day is fetched.
    """
    usable_runs_df = registry.models.filter(
        is_valid_model() & has_required_features(SALE_INPUTS)
    ).select("run_id")
    effective_date = greatest(
        date_add(col("registered_at").cast("date"), 1), day_literal(window.start)
    )
    versions_df = join_skewed(
        registry.versions_of(model_name), usable_runs_df, ["run_id"], "semi"
    ).withColumn("first_day", effective_date)
    latest_per_day_df = get_latest_per_key(
        versions_df.filter(window.contains("first_day")),
        ["first_day"],
        ["model_version"],
    )

    version_changes = []
    for row in sorted(latest_per_day_df.collect(), key=lambda row: row.first_day):
        if not version_changes or row.model_version > version_changes[-1].model_version:
            version_changes.append(row)
    return dict(
        zip((row.first_day for row in version_changes), registry.load(version_changes))
    )


def _score_months(data: HousingData, months: Sequence[DateWindow]) -> DataFrame:
    version_changes = get_model_version_changes(
        data.registry(), SALE_MODEL, DateWindow(months[0].start, months[-1].end)
    )
    versions = list(version_changes.values())
    index_cases = [
        when(col("sale_date") >= day_literal(day), index)
        for index, day in enumerate(version_changes)
    ]
    model_index = coalesce(*reversed(index_cases), lit(None).cast("int"))

    sales_df = data.table("house_sells").filter(
        reduce(operator.or_, (month.contains("sale_date") for month in months))
    )
    return (
        data.with_inputs(sales_df, distinct=True)
        .withColumn("newest", model_index)
        .select(
            "sale_id",
            "sale_date",
            get(
                lit([version.version for version in versions]).cast("array<bigint>"),
                "newest",
            ).alias("model_version"),
            predict_by_model_index(
                [version.model for version in versions], "newest", SALE_INPUTS
            ).alias("predicted_price"),
            year_month(col("sale_date")).alias("yyyy_mm"),
        )
    )
