"""Idempotent loads of source records, houses and sales into workspace tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from pricewright.functions.dates import start_of_day, year_month
from pricewright.operators.features import FeatureStore
from pricewright.operators.ordering import add_row_numbers
from pricewright.parameters import SCORING_WINDOW
from pricewright.plans.feature_definitions import HOUSE_TABLE, house_feature_table
from pricewright.plans.feature_tables import with_null_update_order
from pricewright.plans.inputs import LOADED_SALES, HousingData
from pricewright.session import run_concurrently
from pricewright.sources.files import read_validated_table
from pricewright.sources.schemas import HOUSE_COLUMNS
from pricewright.sources.workspace import SILVER, Table, Workspace


def load_source_records(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Load the source records with their declared schema and quarantine those with missing values.

    Returns each record's acceptance status and missing columns, read back from both output tables.
    """
    workspace = workspace or Workspace.isolated(spark)
    records = read_validated_table(spark, data_dir, "housing_raw")
    required_columns = [*HOUSE_COLUMNS, "price"]
    missing_columns = array_compact(
        array(*(when(isnull(name), name) for name in required_columns))
    )
    incomplete_records = records.filter(
        greatest(*map(isnull, required_columns))
    ).withColumn("missing_columns", missing_columns)

    accepted, quarantined = run_concurrently(
        spark,
        partial(
            workspace.table(SILVER, "source_records").replace,
            records.dropna(subset=required_columns),
        ),
        partial(
            workspace.table(SILVER, "source_quarantine").replace, incomplete_records
        ),
    )
    no_missing_columns = array().cast("array<string>").alias("missing_columns")
    return accepted.select(
        "record_id", lit(True).alias("accepted"), no_missing_columns
    ).unionByName(
        quarantined.select("record_id", lit(False).alias("accepted"), "missing_columns")
    )


def append_new_houses(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Append the source records to the house dimension with sequential surrogate keys.

    The dimension stores the `record_id` of each loaded record, so rerunning the load adds no rows. If the
    workspace has a house feature table, features for the new houses are upserted into it.
    """
    source = HousingData(spark, data_dir, workspace)
    workspace = workspace or Workspace.isolated(spark)
    dimension = workspace.table(SILVER, "house_data")
    store = FeatureStore(workspace)
    houses = source.table("house_data").select(
        "house_id", lit(None).cast("bigint").alias("record_id"), *HOUSE_COLUMNS
    )
    dimension.create_if_absent(houses)
    if "record_id" not in dimension.read().columns:
        dimension.rewrite(houses)
    add_houses(dimension, source.table("housing_raw"))

    if HOUSE_TABLE in store:
        houses_without_features = (
            dimension.read()
            .dropna(subset="record_id")
            .join(store[HOUSE_TABLE].rows, "house_id", "anti")
        )
        if not houses_without_features.isEmpty():
            store.storage(HOUSE_TABLE).upsert(
                with_null_update_order(
                    house_feature_table(houses_without_features).rows
                )
            )
    return dimension.read()


def add_houses(dimension: Table, records: DataFrame) -> None:
    """Append records not yet in the dimension, assigning IDs after the highest `house_id` in `record_id` order."""
    existing_houses = dimension.read()
    new_records = records.join(
        existing_houses.select("record_id").dropna(), "record_id", "anti"
    ).drop("price")
    next_id = existing_houses.agg(coalesce(F.max("house_id") + 1, lit(0))).first()[0]
    new_houses = add_row_numbers(new_records, ["record_id"], "house_id", start=next_id)
    if not new_houses.isEmpty():
        dimension.append(new_houses)


def store_sales_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = SCORING_WINDOW.start,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write the sale facts partitioned by month and return a summary of each stored month.

    The first load contains the sales recorded before `cutoff`; the second has the rest, including late-arriving sales.
    """
    fact_table = (workspace or Workspace.isolated(spark)).table(SILVER, LOADED_SALES)
    sales = HousingData(spark, data_dir, workspace).delivered("house_sells")
    recorded_before_cutoff = col("recorded_at") < start_of_day(cutoff)
    load_sales(fact_table, sales.filter(recorded_before_cutoff), load_no=1)
    load_sales(fact_table, sales.filter(~recorded_before_cutoff), load_no=2)
    return (
        fact_table.read()
        .groupBy("yyyy_mm")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sale_id").alias("sale_count"),
            count_if(col("load_no") == 2).alias("second_load_rows"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.sum("price").alias("price_sum"),
        )
    )


def load_sales(fact_table: Table, sales: DataFrame, load_no: int) -> None:
    """Write a batch of sales partitioned by month and load number.

    Rows from other loads are never rewritten; rerunning a load overwrites only its own partitions.
    """
    partition_columns = {
        "yyyy_mm": year_month(col("sale_date")),
        "load_no": lit(load_no),
    }
    fact_table.replace_partitions(
        sales.withColumns(partition_columns).hint("rebalance", "yyyy_mm"),
        list(partition_columns),
    )
