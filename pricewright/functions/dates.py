"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    dayofyear,
    lit,
    month,
    substring_index,
    weekday,
    when,
    year,
)

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# `weekday` counts from Monday = 0, unlike `dayofweek`.
DATE_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "day_of_week": weekday,
    "day_of_year": dayofyear,
}


def date_parts(day: Column) -> list[Column]:
    """Return one bigint column for each entry in `DATE_PARTS`."""
    return [
        extract_fn(day).cast("bigint").alias(name)
        for name, extract_fn in DATE_PARTS.items()
    ]


def year_month(day: Column) -> Column:
    """Format a date as yyyy-MM (e.g. 2021-03), or "unknown" if it is null."""
    return coalesce(substring_index(day.cast("string"), "-", 2), lit("unknown"))


def day_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight of `day`, for comparison with the tables' `timestamp_ntz` columns."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def strict_day(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd. Return null for invalid dates, including year 0."""
    return when(text.rlike(rf"\A(?!0000){DAY_PATTERN}\z"), text.try_cast("date"))
