"""Incremental prediction updates for late-arriving sales and changed house records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from pricewright.functions.dates import start_of_day
from pricewright.learning.model import Model
from pricewright.operators.joins import join_skewed
from pricewright.operators.keys import filter_new_rows
from pricewright.operators.upserts import KeyedTable
from pricewright.parameters import SCORING_WINDOW, DateWindow
from pricewright.plans.feature_tables import get_latest_updates
from pricewright.plans.inputs import HousingData
from pricewright.sources.schemas import HOUSE_INPUTS, SALE_INPUTS
from pricewright.sources.workspace import GOLD, Table, Workspace


def merge_late_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = SCORING_WINDOW,
    overlap_days: int = 7,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Append predictions for late-arriving sales to the gold table without rescoring or duplicating any sale.

    The first load covers the window's sales that were recorded by its end. The second overlaps
    the first by `overlap_days` so that no records are missed between loads.
    """
    data = HousingData(spark, data_dir, workspace)
    model = data.production().model
    target = (workspace or Workspace.isolated(spark)).table(GOLD, "booked_preds")
    sales = data.sales(window)
    recorded_at = col("recorded_at")
    cutoff = window.end + timedelta(days=1)
    lookback_start = cutoff - timedelta(days=overlap_days)
    add_predictions(
        target, data, sales.filter(recorded_at < start_of_day(cutoff)), model, load_no=1
    )
    add_predictions(
        target,
        data,
        sales.filter(recorded_at >= start_of_day(lookback_start)),
        model,
        load_no=2,
    )
    return target.read()


def add_predictions(
    target: Table, data: HousingData, sales: DataFrame, model: Model, load_no: int
) -> None:
    """Score and append sales that are not yet in the target table, leaving existing rows unchanged."""
    new_sales = filter_new_rows(
        sales, target.read() if target.exists() else None, "sale_id"
    )
    prediction = model.predict(SALE_INPUTS).alias("predicted_price")
    target.append(
        data.with_inputs(new_sales).select(
            "sale_id", "price", prediction, lit(load_no).alias("load_no")
        )
    )


def rescore_changed_houses(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = SCORING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rescore only the sales whose model inputs were changed by house updates, and upsert their predictions.

    Each prediction is stored with its inputs, so later calls on a persistent workspace write only new sales
    and sales whose house has changed again. A different model or window triggers a full refresh.
    Returns the rescored sales with their old and new predictions, which are also saved as an audit trail.
    """
    data = HousingData(spark, data_dir, workspace)
    workspace = workspace or Workspace.isolated(spark)
    production = data.production()
    prediction = production.model.predict(SALE_INPUTS)
    columns = ["sale_id", "house_id", "sale_date", *SALE_INPUTS]

    target = KeyedTable(workspace.table(GOLD, "current_preds"))
    description = f"Predictions by the model of run {production.run_id} for {window}"
    is_incremental = target.table.exists() and target.table.description() == description
    new_sales = filter_new_rows(
        data.sales(window), target.table.read() if is_incremental else None, "sale_id"
    )
    scored = data.with_inputs(new_sales).select(
        *columns, prediction.alias("predicted_price")
    )
    if is_incremental:
        target.upsert(scored)
    else:
        target.create(scored, ["sale_id"], description, layered=True)

    changed = get_sales_with_changed_inputs(target.read(), data.table("house_updates"))
    revisions = workspace.table(GOLD, "prediction_revisions").replace(
        changed.select(
            *columns,
            col("predicted_price").alias("old_prediction"),
            prediction.alias("new_prediction"),
        )
    )
    target.upsert(revisions.withColumnRenamed("new_prediction", "predicted_price"))
    return revisions.select("sale_id", "house_id", "old_prediction", "new_prediction")


def get_sales_with_changed_inputs(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Return sales whose inputs differ (null-safe) from their house's latest update, with the new values applied."""
    latest = get_latest_updates(updates).select(
        "house_id", struct(*HOUSE_INPUTS).alias("latest")
    )
    joined = join_skewed(sales, latest, ["house_id"], "inner", spread_by=["sale_id"])
    changed = joined.filter(~struct(*HOUSE_INPUTS).eqNullSafe(col("latest")))
    return changed.drop(*HOUSE_INPUTS).select("*", "latest.*")
