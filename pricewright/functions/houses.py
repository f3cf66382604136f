"""Expressions that bucket house measurements into categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Age bands with their inclusive lower bounds in years, oldest first.
AGE_BANDS = (("40+", 40), ("20-40", 20), ("5-20", 5), ("0-5", 0))
# The inclusive range of latitudes that counts as downtown.
DOWNTOWN_LATITUDES = (37, 38)


def age_band(age: Column) -> Column:
    """Bucket `age` into `AGE_BANDS`. Return "Unknown" for a null or negative age."""
    return coalesce(
        *(when(age >= min_age, band) for band, min_age in AGE_BANDS), lit("Unknown")
    )


def location(latitude: Column) -> Column:
    """Return "Downtown" within `DOWNTOWN_LATITUDES`, otherwise "Metro" (including for a null latitude)."""
    return when(latitude.between(*DOWNTOWN_LATITUDES), "Downtown").otherwise("Metro")
