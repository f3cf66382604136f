"""Expressions for parsing and validating numeric values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, trim, when

# A decimal with optional sign, point and exponent. Spark's cast alone would also accept "1d" or "nan".
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Trim `text` and parse it as a double. Return null if it is malformed or not finite."""
    trimmed = trim(text)
    return when(trimmed.rlike(DECIMAL_PATTERN), finite(trimmed.try_cast("double")))


def to_bounded_int(value: Column, min_value: int, max_value: int) -> Column:
    """Cast `value` to int if it is a whole number within the inclusive bounds, otherwise return null."""
    return when(
        value.between(min_value, max_value) & (rint(value) == value),
        value.try_cast("int"),
    )
