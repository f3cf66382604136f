"""Building and validating a star schema of houses, dates and sales from source records."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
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

from pricewright.functions.dates import DATE_PARTS, year_month
from pricewright.functions.draws import random_date
from pricewright.operators.calendar import build_covering_calendar, build_calendar
from pricewright.operators.features import FeatureStore, attach_features
from pricewright.operators.joins import join_skewed
from pricewright.operators.ordering import add_row_numbers
from pricewright.parameters import CALENDAR_YEAR, DEFAULT_SEED, DateWindow
from pricewright.plans.feature_definitions import (
    DATE_LOOKUP,
    DATE_TABLE,
    date_feature_table,
)
from pricewright.plans.inputs import CALENDAR_TABLE, HousingData
from pricewright.session import run_concurrently
from pricewright.sources.files import read_table
from pricewright.sources.schemas import HOUSE_COLUMNS
from pricewright.sources.workspace import GOLD, SILVER, Workspace

STAR_COLUMNS = (
    "house_id",
    *HOUSE_COLUMNS,
    "sale_date",
    *DATE_PARTS,
    "is_vacation",
    "price",
)

# Number of vacation dates to sample. Sampled vacation and sale dates exclude the calendar's last day.
VACATION_SAMPLE_SIZE = 15
DATE_SAMPLING_WINDOW = DateWindow(
    CALENDAR_YEAR.start, CALENDAR_YEAR.end - timedelta(days=1)
)


def prep_star_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Split the source records into the four `ml_silver` tables and return them joined, one row per house."""
    tables = save_star_schema(
        read_table(spark, data_dir, "housing_raw"),
        workspace or Workspace.standard(spark),
        seed,
    )
    # Every house has exactly one sale here, so the join key is not skewed.
    house_sales = tables["house_data"].join(tables["house_sells"], "house_id", "left")
    date_features = date_feature_table(tables[CALENDAR_TABLE], tables["vacations"])
    return attach_features(
        house_sales, {DATE_TABLE: date_features}, [DATE_LOOKUP]
    ).select(*STAR_COLUMNS)


def save_star_schema(
    records: DataFrame, workspace: Workspace, seed: int
) -> dict[str, DataFrame]:
    """Overwrite and return the house, calendar and vacation dimensions and the sales fact table.

    The records have no house keys or dates. Houses get surrogate keys from 0 in record order, and each gets
    one sale on a seeded random date. Vacation dates are sampled with replacement, so duplicates are possible.
    """
    spark = workspace.spark
    houses = add_row_numbers(records, ["record_id"], "house_id", start=0)
    sale_date = random_date("house_id", seed, "sale date", DATE_SAMPLING_WINDOW).alias(
        "sale_date"
    )
    recorded_at = sale_date.cast("timestamp_ntz").alias("recorded_at")
    vacation_date = random_date("id", seed, "vacation", DATE_SAMPLING_WINDOW).alias(
        "vacation_date"
    )
    tables = {
        "house_data": houses.select("house_id", *HOUSE_COLUMNS),
        CALENDAR_TABLE: build_calendar(spark, CALENDAR_YEAR),
        "vacations": spark.range(0, VACATION_SAMPLE_SIZE, 1, 1).select(
            vacation_date, lit(True).alias("is_vacation")
        ),
        "house_sells": houses.select(
            col("house_id").alias("sale_id"),
            "house_id",
            sale_date,
            "price",
            recorded_at,
        ),
    }
    workspace.create_database(SILVER)
    workspace.create_database(GOLD)
    writes = (
        partial(workspace.table(SILVER, name).replace, df)
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def star_check(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Return every house with its sales, calendar attributes and vacation flag for post-load validation.

    Rows are not deduplicated: duplicate sales are retained, and a duplicate vacation date fans out its sales.
    """
    data = HousingData(spark, data_dir, workspace)
    return join_star(
        data.table("house_data"),
        data.table("house_sells"),
        data.calendar(),
        data.table("vacations"),
    )


def join_star(
    houses: DataFrame, sales: DataFrame, calendar: DataFrame, vacations: DataFrame
) -> DataFrame:
    """Left-join houses to their sales, then to the calendar and vacation dimensions.

    A left join cannot split a skewed key on its right side, so this uses a skew-aware inner join
    from sales to houses and unions the result with the unsold houses.
    """
    sales = sales.filter(col("house_id").isNotNull()).select(
        "house_id", "sale_date", "price"
    )
    date_dim = broadcast(calendar.withColumnRenamed("calendar_date", "sale_date"))
    sold = join_skewed(sales, houses, ["house_id"], "inner", spread_by=["sale_date"])
    sold = sold.join(date_dim, "sale_date", "left")
    sold = join_skewed(
        sold,
        vacations.withColumnRenamed("vacation_date", "sale_date"),
        ["sale_date"],
        keys_like=sales,
    )
    unsold = houses.join(sales.select("house_id").distinct(), "house_id", "anti")
    return (
        sold.unionByName(unsold, allowMissingColumns=True)
        .fillna({"is_vacation": False})
        .select(*STAR_COLUMNS)
    )


def star_integrity_report(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Count integrity issues that would cause missing data or duplicate rows when joining sales to the dimensions.

    Sales are pre-aggregated by house and by date, so each join key appears only once.
    """
    data = HousingData(spark, data_dir, workspace)
    sales = data.table("house_sells")

    def count_sales_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    known_houses = data.table("house_data").select("house_id", lit(True).alias("known"))
    sales_by_house = (
        sales.groupBy("house_id").count().join(known_houses, "house_id", "full")
    )
    house_stats = sales_by_house.agg(
        count("known").alias("houses"),
        count_if(isnull("count")).alias("unsold_house"),
        count_sales_where(isnull("house_id")).alias("null_house"),
        count_sales_where(isnotnull("house_id") & isnull("known")).alias(
            "unknown_house"
        ),
    )

    vacation_counts = (
        data.table("vacations")
        .groupBy("vacation_date")
        .count()
        .toDF("sale_date", "listings")
    )
    sales_by_date = sales.groupBy("sale_date").agg(
        count("*").alias("count"), count("price").alias("priced")
    )
    date_stats = sales_by_date.join(vacation_counts, "sale_date", "left").agg(
        F.sum("count").alias("sales"),
        count_sales_where(isnull("sale_date")).alias("null_date"),
        count_sales_where(~CALENDAR_YEAR.contains("sale_date")).alias(
            "outside_calendar"
        ),
        F.sum(col("count") - col("priced")).alias("no_price"),
        F.sum(col("count") * (col("listings") - 1)).alias("vacation_fanout"),
    )
    duplicate_stats = sales.agg(
        (count("*") - count_distinct("sale_id")).alias("repeated_sale")
    )

    stats = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (house_stats, date_stats, duplicate_stats),
    )
    totals = {name: coalesce(F.sum(name), lit(0)) for name in stats.columns}
    house_count = totals.pop("houses")
    sale_count = totals.pop("sales")
    checks = [
        struct(
            lit(name).alias("check_name"),
            issue_count.alias("found"),
            (house_count if name == "unsold_house" else sale_count).alias("checked"),
        )
        for name, issue_count in totals.items()
    ]
    return stats.agg(array(*checks).alias("checks")).select(inline("checks"))


def calendar_dimension(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Save a calendar dimension covering every year with sales, so that every non-null sale date has a match.

    Downstream jobs in the workspace use this calendar, and any saved date features are refreshed.
    """
    data = HousingData(spark, data_dir, workspace)
    calendar = build_covering_calendar(data.table("house_sells"), "sale_date")
    table = (workspace or Workspace.isolated(spark)).table(SILVER, CALENDAR_TABLE)
    saved = table.replace(
        calendar.withColumn("yyyy_mm", year_month(col("calendar_date")))
    )
    if workspace and DATE_TABLE in FeatureStore(workspace):
        FeatureStore(workspace).save(data.date_features())
    return saved
