"""Streaming ingestion, scoring and monitoring of sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnull, lit, try_divide, when

from pricewright.parameters import CALENDAR_YEAR
from pricewright.plans.inputs import INGESTED_SALES, HousingData
from pricewright.session import run_concurrently
from pricewright.sources.records import empty_table
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.workspace import GOLD, SILVER, Workspace
from pricewright.streaming.batches import FILES_PER_BATCH, process_available_files
from pricewright.streaming.ledger import SaleLedger


def stream_ingest_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Ingest each sale exactly once into the fact table or the quarantine table, adding its booking lag.

    Duplicates of a sale get the same validation result, so each table can be deduplicated independently.
    """
    data = HousingData(spark, data_dir)
    workspace = workspace or Workspace.isolated(spark)
    facts = workspace.table(SILVER, INGESTED_SALES)
    quarantine = workspace.table(SILVER, "arrived_sale_quarantine")
    validation_status = (
        when(isnull("house_id"), "null_house")
        .when(isnull("sale_date"), "null_date")
        .when(~CALENDAR_YEAR.contains("sale_date"), "outside_calendar")
        .otherwise("ok")
    )
    audit_columns = {
        "verdict": validation_status,
        "lag_days": datediff(col("recorded_at").cast("date"), "sale_date"),
    }
    fact_ledger = SaleLedger(facts, audit_columns)
    quarantine_ledger = SaleLedger(quarantine, audit_columns)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            partial(
                fact_ledger.add, batch_df.filter(validation_status == "ok"), batch_id
            ),
            partial(
                quarantine_ledger.add,
                batch_df.filter(validation_status != "ok"),
                batch_id,
            ),
        )

    if not (facts.exists() and quarantine.exists()):
        run_concurrently(spark, fact_ledger.clear, quarantine_ledger.clear)
    process_available_files(data, "house_sells", facts, ingest_batch, files_per_batch)
    return (
        facts.read()
        .unionByName(quarantine.read())
        .select("sale_id", "house_id", "sale_date", "price", *audit_columns)
    )


def stream_score_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Look up features for incoming sales, score them with the Production model and write them to the gold layer.

    Each batch overwrites its own partition, so replays are idempotent.
    """
    data = HousingData(spark, data_dir, workspace)
    production = data.production()
    predictions_table = (workspace or Workspace.isolated(spark)).table(
        GOLD, "streamed_preds"
    )

    def predict_prices(sales: DataFrame, batch_id: int) -> DataFrame:
        return data.with_inputs(sales).select(
            "sale_id",
            "house_id",
            "sale_date",
            "price",
            lit(production.version).cast("bigint").alias("model_version"),
            production.model.predict(SALE_INPUTS).alias("predicted_price"),
            lit(batch_id).cast("bigint").alias("batch_id"),
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.replace_partitions(
            predict_prices(batch_df, batch_id), ["batch_id"]
        )

    predictions_table.create_if_absent(
        predict_prices(empty_table(spark, "house_sells"), 0), partition_by=["batch_id"]
    )
    process_available_files(
        data, "house_sells", predictions_table, score_batch, files_per_batch
    )
    return predictions_table.read().drop("batch_id")


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Incrementally aggregate prediction error by sale date, updating past dates when late sales arrive.

    A ledger records the batch in which each sale first appeared, and only new sales are added to the daily
    totals. The daily table stores the last applied batch ID, so replayed batches are not double-counted.
    """
    data = HousingData(spark, data_dir, workspace)
    model = data.production().model
    workspace = workspace or Workspace.isolated(spark)
    ledger = SaleLedger(workspace.table(SILVER, "counted_sales"))
    daily_table = workspace.table(GOLD, "daily_error")

    def compute_error_terms(sales: DataFrame) -> DataFrame:
        error = col("error")
        return (
            data.with_inputs(sales)
            .withColumn("error", model.predict(SALE_INPUTS) - col("price"))
            .select(
                "sale_date",
                lit(1).alias("sale_count"),
                error.isNotNull().cast("int").alias("pairs"),
                error.alias("error_sum"),
                (error**2).alias("square_sum"),
            )
        )

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > int(daily_table.properties()["last_batch_id"]):
            error_terms = compute_error_terms(
                ledger.add(
                    batch_df.filter(CALENDAR_YEAR.contains("sale_date")), batch_id
                )
            )
            totals = _aggregate_daily_totals(
                daily_table.read().select(error_terms.columns).unionByName(error_terms)
            )
            daily_table.rewrite(totals, last_batch_id=str(batch_id))

    if not (ledger.table.exists() and daily_table.exists()):
        daily_table.drop()
        daily_table.replace(
            _aggregate_daily_totals(compute_error_terms(ledger.clear())),
            properties={"last_batch_id": "-1"},
        )
    process_available_files(
        data, "house_sells", daily_table, update_daily_totals, files_per_batch
    )
    return daily_table.read().select(
        "sale_date", "sale_count", "pairs", "mean_error", "mse"
    )


def _aggregate_daily_totals(partial_totals: DataFrame) -> DataFrame:
    return (
        partial_totals.groupBy("sale_date")
        .agg(*(F.sum(name).alias(name) for name in partial_totals.columns[1:]))
        .withColumns(
            {
                "mean_error": try_divide("error_sum", "pairs"),
                "mse": try_divide("square_sum", "pairs"),
            }
        )
    )
