"""Jobs that build, validate and upsert the keyed feature tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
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
    struct,
    when,
)

from pricewright.operators.features import FeatureStore, FeatureTable
from pricewright.operators.keys import find_key_violations, get_latest_per_key
from pricewright.plans.feature_definitions import (
    HOUSE_FEATURES,
    HOUSE_TABLE,
    house_feature_table,
    save_feature_tables,
)
from pricewright.plans.inputs import HousingData
from pricewright.session import background
from pricewright.sources.schemas import SCHEMAS
from pricewright.sources.workspace import SILVER, Workspace

# The latest update per house takes precedence; ties are broken by the highest update ID.
UPDATE_ORDER = ("changed_at", "update_id")

CANDIDATE_KEYS = {
    "house_data": ["house_id"],
    "house_updates": ["house_id"],
    "house_sells": ["house_id", "sale_date"],
    "vacations": ["vacation_date"],
}


def house_features(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Transform the house dimension into the keyed house feature table, with age bands and a location."""
    store = FeatureStore(workspace or Workspace.isolated(spark))
    return store.save(HousingData(spark, data_dir, workspace).house_features())


def date_features(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Join the calendar with the vacation dates to build the keyed date feature table."""
    store = FeatureStore(workspace or Workspace.isolated(spark))
    return store.save(HousingData(spark, data_dir, workspace).date_features())


def build_feature_store(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Save both feature tables in the `feature_store` database, and return a profile of each stored column."""
    data = HousingData(spark, data_dir, workspace)
    store = save_feature_tables(
        workspace or Workspace.standard(spark),
        data.house_features(),
        data.date_features(),
    )
    return reduce(DataFrame.unionByName, map(describe_columns, store.values()))


def describe_columns(table: FeatureTable) -> DataFrame:
    """Return one row per feature table column, with a primary key flag and exact null and distinct counts."""
    column_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(name in table.key).alias("is_key"),
            lit(table.description).cast("string").alias("description"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            (count(name) if [name] == list(table.key) else count_distinct(name)).alias(
                "distinct_count"
            ),
        )
        for position, name in enumerate(table.rows.columns, start=1)
    ]
    return table.rows.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def feature_key_violations(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """List the null and duplicate keys that would prevent saving an input table as a feature table.

    Runs the same key validation as `FeatureStore.save`, without saving anything.
    """
    data = HousingData(spark, data_dir, workspace)
    violation_dfs = (
        find_key_violations(data.table(name), key)
        .withColumnsRenamed({"sale_date": "key_date", "vacation_date": "key_date"})
        .withColumn("candidate", lit(name))
        for name, key in CANDIDATE_KEYS.items()
    )
    all_violations_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), violation_dfs
    )
    return all_violations_df.select(
        "candidate", "house_id", "key_date", "row_count", "violation"
    )


def upsert_house_features(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert updates into the house feature table, and report each house as inserted, updated or unchanged.

    Updates with a null `house_id` are quarantined. If the upsert fails, the table is left unchanged.
    """
    data = HousingData(spark, data_dir, workspace)
    workspace = workspace or Workspace.isolated(spark)
    store = FeatureStore(workspace)
    updates_df = data.table("house_updates")
    target_table = store.storage(HOUSE_TABLE)
    with background(spark) as submit:
        submit(
            workspace.table(SILVER, "house_update_quarantine").replace,
            updates_df.filter(isnull("house_id")),
        )
        previous_df = (
            target_table.read()
            if HOUSE_TABLE in store
            else store.save(data.house_features())
        )
        target_table.upsert(
            house_feature_table(get_latest_updates(updates_df), *UPDATE_ORDER).rows
        )

    features = struct(*HOUSE_FEATURES)
    previous_features = col("earlier")
    outcome = (
        when(previous_features.isNull(), "inserted")
        .when(features.eqNullSafe(previous_features), "unchanged")
        .otherwise("updated")
    )
    return (
        target_table.read()
        .join(
            previous_df.select("house_id", features.alias("earlier")),
            "house_id",
            "left",
        )
        .select("house_id", *HOUSE_FEATURES, outcome.alias("outcome"))
    )


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each house. Updates are full rows, so their nulls overwrite existing values."""
    return get_latest_per_key(
        updates_df.filter(isnotnull("house_id")), ["house_id"], UPDATE_ORDER
    )


def with_null_update_order(features_df: DataFrame) -> DataFrame:
    """Add the `UPDATE_ORDER` columns as nulls, so that any update takes precedence over these rows."""
    updates_schema = SCHEMAS["house_updates"]
    return features_df.withColumns(
        {name: lit(None).cast(updates_schema[name].dataType) for name in UPDATE_ORDER}
    )
