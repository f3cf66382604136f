"""Batch scoring of sales, houses and source records with registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, isnotnull, least, lit, when

from pricewright.functions.dates import date_parts, day_literal
from pricewright.learning.model import Model
from pricewright.operators.features import FeatureStore, attach_features
from pricewright.parameters import (
    CALENDAR_YEAR,
    SALE_MODEL,
    SCORING_STAGES,
    SCORING_WINDOW,
    TUNED_MODEL,
    UNSTAGED,
    DateWindow,
)
from pricewright.plans.feature_definitions import HOUSE_TABLE, SALE_INPUT_LOOKUPS
from pricewright.plans.inputs import HousingData
from pricewright.sources.schemas import HOUSE_COLUMNS, SALE_INPUTS
from pricewright.sources.workspace import GOLD, Workspace
from pricewright.tracking.registry import predict_with_version

PREDICTIONS_TABLE = "housing_preds"


def score_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = str(SCORING_WINDOW.start),
    end: str = str(SCORING_WINDOW.end),
    stage: str = UNSTAGED,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score a window of sales with the model in the given stage, and overwrite `ml_gold.housing_preds`.

    The parameters and model are validated before anything is written. If the job fails
    after that, the existing predictions are preserved.
    """
    window = DateWindow.parse(start, end)
    data = HousingData(spark, data_dir, workspace)
    model = data.registry().load_stage(SALE_MODEL, stage).model
    store = data.saved_features(workspace or Workspace.standard(spark))
    return publish_predictions(data.sales(window), store, model)


def publish_predictions(
    sales: DataFrame, store: FeatureStore, model: Model
) -> DataFrame:
    """Overwrite the gold table with the sales, their features and predictions, and return the saved table."""
    inputs = attach_features(sales, store, SALE_INPUT_LOOKUPS, exclude=["recorded_at"])
    scored = inputs.withColumn("predicted_price", model.predict(SALE_INPUTS))
    return store.workspace.table(GOLD, PREDICTIONS_TABLE).replace(scored)


def score_source_by_version(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = TUNED_MODEL,
    version: int = 2,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Predict a price for every source record with a pinned model version, regardless of its stage."""
    data = HousingData(spark, data_dir, workspace)
    model = data.registry().load_version(name, version).model
    return data.table("housing_raw").select(
        "record_id", "price", model.predict(HOUSE_COLUMNS).alias("predicted_price")
    )


def score_all_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = SCORING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score a window of sales with the models in all three stages and report the spread of their predictions.

    A stage without a valid model yields null predictions and does not affect the other stages.
    """
    data = HousingData(spark, data_dir, workspace)
    stages = data.registry().load_stages(SALE_MODEL)
    predictions = {
        f"{stage.lower()}_prediction": predict_with_version(
            stages.get(stage), SALE_INPUTS
        )
        for stage in SCORING_STAGES
    }
    non_null_count = sum(isnotnull(name).cast("int") for name in predictions)
    spread = when(non_null_count >= 2, greatest(*predictions) - least(*predictions))
    scored = data.sale_inputs(window).withColumns(predictions)
    return scored.select("sale_id", "price", *predictions, spread.alias("spread"))


def value_all_houses(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Save a year-end valuation for every house, sold or not, using the last day of the year as the sale date."""
    data = HousingData(spark, data_dir, workspace)
    production = data.production()
    year_end = day_literal(CALENDAR_YEAR.end)
    # No join is needed: the table already has the house features, and the date is a constant.
    inputs = data.features()[HOUSE_TABLE].rows.select("*", *date_parts(year_end))
    valuations = inputs.select(
        "house_id",
        year_end.alias("valuation_date"),
        lit(production.version).cast("bigint").alias("model_version"),
        production.model.predict(SALE_INPUTS).alias("predicted_price"),
    )
    return (
        (workspace or Workspace.isolated(spark))
        .table(GOLD, "house_valuations")
        .replace(valuations)
    )
