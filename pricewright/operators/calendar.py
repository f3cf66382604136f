"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    make_date,
    sequence,
    unix_date,
    year,
)

from pricewright.functions.dates import date_parts, day_literal
from pricewright.parameters import DateWindow


def build_calendar(spark: SparkSession, window: DateWindow) -> DataFrame:
    """Return one row per day in the window, with `calendar_date` and its date parts."""
    offsets = spark.range(0, window.days, numPartitions=1)
    return _with_date_parts(
        offsets.select(date_add(day_literal(window.start), col("id").cast("int")))
    )


def build_covering_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row per day of every year from the earliest to the latest in `date_column`, inclusive."""
    year_range = df.agg(
        sequence(year(F.min(date_column)), year(F.max(date_column))).alias("years")
    )
    years = year_range.select(explode("years").alias("year"))
    days = sequence(
        unix_date(make_date("year", lit(1), lit(1))),
        unix_date(make_date("year", lit(12), lit(31))),
    )
    return _with_date_parts(
        years.select(explode(days).alias("day")).select(date_from_unix_date("day"))
    )


def _with_date_parts(dates: DataFrame) -> DataFrame:
    return dates.toDF("calendar_date").select(
        "calendar_date", *date_parts(col("calendar_date"))
    )
