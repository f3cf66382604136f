"""Edge-case tests for column expressions and run parameters."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import array, col, day

from pricewright.errors import ParameterError
from pricewright.functions.dates import date_parts, strict_day, year_month
from pricewright.functions.draws import random_date
from pricewright.functions.houses import age_band, location
from pricewright.functions.numbers import finite, parse_number, to_bounded_int
from pricewright.parameters import DateWindow, check_stage, parse_day
from pricewright.sources.records import create_dataframe

MALFORMED_DAYS = [
    "2021-02-29",
    "2021-1-5",
    "20210105",
    " 2021-01-05",
    "2021-01-05\n",
    "0000-01-01",
    "٢٠٢١-01-05",
    "",
]


def assert_maps(spark, column_fn, data_type, expected):
    input_df = create_dataframe(
        spark, ({"value": value} for value in expected), f"value {data_type}"
    )
    assert [
        row[0] for row in input_df.select(column_fn(col("value"))).collect()
    ] == list(expected.values())


def test_age_band_lower_bounds_are_inclusive(spark):
    expected = {
        -1: "Unknown",
        0: "0-5",
        4.99: "0-5",
        5: "5-20",
        20: "20-40",
        39.9: "20-40",
        40: "40+",
        None: "Unknown",
    }
    assert_maps(spark, age_band, "double", expected)


def test_downtown_latitude_bounds_are_inclusive(spark):
    expected = {
        36.99: "Metro",
        37: "Downtown",
        38: "Downtown",
        38.01: "Metro",
        None: "Metro",
    }
    assert_maps(spark, location, "double", expected)


def test_non_finite_values_become_null(spark):
    assert_maps(
        spark,
        finite,
        "double",
        {1e308: 1e308, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["nan", "inf", "0,41", "1d", "1e999", "", ".", "1\n", None]
    )
    assert_maps(
        spark,
        parse_number,
        "string",
        {" 20.0 ": 20, "1.2e-02": 0.012, "-.5": -0.5, "+3.": 3, **invalid_cases},
    )


def test_to_bounded_int_accepts_only_integers_in_range(spark):
    expected = {10.0: 10, 30.0: 30, 9.0: None, 20.5: None, 1e300: None}
    assert_maps(spark, lambda value: to_bounded_int(value, 10, 30), "double", expected)


def test_weeks_start_on_monday(spark):
    expected = {
        date(2021, 1, 3): [2021, 1, 3, 6, 3],
        date(2020, 12, 28): [2020, 12, 28, 0, 363],
    }
    assert_maps(spark, lambda date_col: array(*date_parts(date_col)), "date", expected)


def test_year_month_formats_as_yyyy_mm(spark):
    assert_maps(
        spark,
        year_month,
        "date",
        {date(2021, 3, 31): "2021-03", date(987, 1, 1): "0987-01", None: "unknown"},
    )


def test_date_columns_require_strict_iso_format(spark):
    assert_maps(
        spark,
        strict_day,
        "string",
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(MALFORMED_DAYS)},
    )


@pytest.mark.parametrize("text", [*MALFORMED_DAYS, None])
def test_date_parameters_require_strict_iso_format(text):
    with pytest.raises(ParameterError):
        parse_day(text)


@pytest.mark.parametrize("stage", [None, "Archived", "production", "None "])
def test_only_scoring_stages_are_accepted(stage):
    with pytest.raises(ParameterError):
        check_stage(stage)


def test_date_window_rejects_end_before_start():
    with pytest.raises(ParameterError):
        DateWindow.parse("2021-01-02", "2021-01-01")


def test_date_window_splits_at_month_boundaries():
    months = DateWindow.parse("2019-12-31", "2020-02-29").months()
    assert list(map(str, months)) == [
        "2019-12-31..2019-12-31",
        "2020-01-01..2020-01-31",
        "2020-02-01..2020-02-29",
    ]


def test_random_dates_are_uniform_over_window(spark):
    date_col = random_date(
        "id", 7, "test", DateWindow.parse("2021-01-01", "2021-01-10")
    )
    counts = dict(spark.range(100_000).groupBy(day(date_col)).count().collect())
    assert counts == pytest.approx(dict.fromkeys(range(1, 11), 10_000), abs=400)
