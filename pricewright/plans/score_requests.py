"""Validation and batch scoring of queued requests with free-text parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)

from pricewright.functions.dates import strict_day
from pricewright.learning.model import null_prediction
from pricewright.operators.joins import join_skewed
from pricewright.parameters import (
    CALENDAR_YEAR,
    SALE_MODEL,
    SCORING_STAGES,
    SCORING_WINDOW,
    UNSTAGED,
    DateWindow,
)
from pricewright.plans.inputs import HousingData
from pricewright.sources.records import empty_table
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.workspace import GOLD, Workspace
from pricewright.tracking.registry import ModelVersion

REQUEST_DEFAULTS = {
    "start_date": str(SCORING_WINDOW.start),
    "end_date": str(SCORING_WINDOW.end),
    "model_stage": UNSTAGED,
}


def serve_score_requests(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Validate the queued scoring requests and save predictions for the valid ones, partitioned by request ID.

    Request text is only compared and parsed as data, never executed. All requests are served in a
    single pass over the sales. Returns each request's outcome and a summary of its saved predictions.
    """
    data = HousingData(spark, data_dir, workspace)
    stages = data.registry().load_stages(SALE_MODEL)
    servable = {stage: version for stage, version in stages.items() if version.model}
    requests = validate_requests(data.table("score_requests"), servable)
    is_valid = col("outcome") == "ok"

    table = (workspace or Workspace.isolated(spark)).table(GOLD, "requested_preds")
    predictions = _score_requested_sales(data, requests.filter(is_valid), servable)
    saved = table.replace(
        predictions.hint("rebalance", "request_id"), partition_by=["request_id"]
    )
    request_stats = saved.groupBy("request_id").agg(
        count("*").alias("sale_rows"),
        count("predicted_price").alias("scored_rows"),
        avg("predicted_price").alias("mean_prediction"),
    )
    counts = (
        when(is_valid, coalesce(name, lit(0))).alias(name)
        for name in ("sale_rows", "scored_rows")
    )
    summary = requests.join(request_stats, "request_id", "left")
    return summary.select(
        "request_id", "outcome", "model_version", *counts, "mean_prediction"
    )


def validate_requests(
    requests: DataFrame, servable: Mapping[str, ModelVersion]
) -> DataFrame:
    """Fill in request defaults, parse the dates, and add the `outcome` and `model_version` columns."""
    stage = col("model_stage")
    outcome = (
        when(isnull("start_date") | isnull("end_date"), "bad_date")
        .when(col("start_date") > col("end_date"), "bad_range")
        .when(~stage.isin(*SCORING_STAGES), "bad_stage")
        .when(~stage.isin(list(servable)), "no_model")
        .otherwise("ok")
    )
    versions = (
        when((outcome == "ok") & (stage == name), entry.version)
        for name, entry in servable.items()
    )
    return (
        requests.fillna(REQUEST_DEFAULTS)
        .withColumns(
            {name: strict_day(col(name)) for name in ("start_date", "end_date")}
        )
        .withColumns(
            {
                "outcome": outcome,
                "model_version": coalesce(*versions, lit(None)).cast("bigint"),
            }
        )
    )


def _score_requested_sales(
    data: HousingData, requests: DataFrame, servable: Mapping[str, ModelVersion]
) -> DataFrame:
    """Return one row per request and sale in its window, scoring each sale only once per requested stage."""
    start, end, stages = requests.agg(
        F.min("start_date"), F.max("end_date"), collect_set("model_stage")
    ).first()
    sales = (
        data.sales(DateWindow(start, end))
        if stages
        else empty_table(data.spark, "house_sells")
    )
    sales = sales.select(
        "sale_id",
        "house_id",
        "sale_date",
        _month_bucket(col("sale_date")).alias("period"),
    )
    stage_predictions = (
        servable[stage].model.predict(SALE_INPUTS).alias(stage) for stage in stages
    )
    scored = data.with_inputs(sales).select(*sales.columns, *stage_predictions)
    # Explode each request into the month buckets it overlaps to turn the range join into an equi-join.
    periods = sequence(_month_bucket(col("start_date")), _month_bucket(col("end_date")))
    requests_by_period = requests.withColumn("period", explode(periods))
    prediction = coalesce(
        *(when(col("model_stage") == name, col(name)) for name in stages),
        null_prediction(),
    )
    return (
        join_skewed(
            scored,
            requests_by_period,
            ["period"],
            "inner",
            spread_by=["sale_id"],
            keys_like=sales,
        )
        .filter(col("sale_date").between(col("start_date"), col("end_date")))
        .select(
            "sale_id",
            "house_id",
            "sale_date",
            "model_version",
            prediction.alias("predicted_price"),
            "request_id",
        )
    )


def _month_bucket(date_col: Column) -> Column:
    """Return the month number within `CALENDAR_YEAR`, clamped to 0 for earlier dates and 13 for later ones."""
    month_index = (year(date_col) - CALENDAR_YEAR.start.year) * 12 + month(date_col)
    return greatest(least(month_index, lit(13)), lit(0))
