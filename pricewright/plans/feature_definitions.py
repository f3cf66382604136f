"""House and date feature definitions, and the feature lookups used by the price models."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricewright.functions.houses import age_band, location
from pricewright.operators.features import FeatureLookup, FeatureStore, FeatureTable
from pricewright.session import run_concurrently
from pricewright.sources.schemas import DATE_INPUTS, HOUSE_INPUTS
from pricewright.sources.workspace import Workspace

HOUSE_TABLE = "house_features"
DATE_TABLE = "date_features"
HOUSE_FEATURES = (
    "med_inc",
    "house_age",
    "ave_rooms",
    "ave_bedrms",
    "population",
    "ave_occup",
    "location",
)

HOUSE_LOOKUP = FeatureLookup(HOUSE_TABLE, by=["house_id"])
# The date table has one row per day of the calendar year.
DATE_LOOKUP = FeatureLookup(DATE_TABLE, by=["sale_date"], fixed_size=True)
ALL_FEATURE_LOOKUPS = (HOUSE_LOOKUP, DATE_LOOKUP)
SALE_INPUT_LOOKUPS = (
    replace(HOUSE_LOOKUP, features=HOUSE_INPUTS),
    replace(DATE_LOOKUP, features=DATE_INPUTS),
)


def house_feature_table(houses_df: DataFrame, *extra_cols: str) -> FeatureTable:
    """Build the house feature table with an age band, a location derived from latitude, and any `extra_cols`.

    Age band and location are never null, so a null after a lookup means the house was not found.
    """
    features_df = houses_df.withColumns(
        {"house_age": age_band(col("house_age")), "location": location(col("latitude"))}
    )
    return FeatureTable(
        HOUSE_TABLE,
        ["house_id"],
        features_df.select("house_id", *HOUSE_FEATURES, *extra_cols),
        "House Features",
    )


def date_feature_table(calendar_df: DataFrame, vacations_df: DataFrame) -> FeatureTable:
    """Build the date feature table: the calendar plus a non-null vacation flag. Vacation dates are deduplicated."""
    vacation_dates_df = vacations_df.withColumnRenamed("vacation_date", "calendar_date")
    flags_df = vacation_dates_df.groupBy("calendar_date").agg(
        F.max("is_vacation").alias("is_vacation")
    )
    features_df = calendar_df.join(flags_df, "calendar_date", "left").fillna(
        {"is_vacation": False}
    )
    return FeatureTable(DATE_TABLE, ["calendar_date"], features_df, "Date Features")


def save_feature_tables(workspace: Workspace, *tables: FeatureTable) -> FeatureStore:
    store = FeatureStore(workspace)
    run_concurrently(workspace.spark, *(partial(store.save, table) for table in tables))
    return store
