"""Tests for properties of the load, star schema, split and profiling jobs that cannot be expressed in SQL."""

from __future__ import annotations

import calendar
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from pricewright.plans.evaluation import approx_error_quantiles
from pricewright.plans.loads import append_new_houses, load_sales
from pricewright.plans.profiles import approx_houses_per_window, approx_source_profile
from pricewright.plans.star_schema import prep_star_schema
from pricewright.plans.training_sets import split_stable_under_growth, split_train_test
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import SCHEMAS
from pricewright.sources.workspace import GOLD, SILVER
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    append_input_file,
    duckdb_result,
    simulate_restart,
    make_sale,
    write_tables,
)

# This seed generates a duplicate vacation date.
REPEATING_SEED = 2


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql):
    return duckdb_result(data_dir, sql).to_pandas(date_as_object=False)


def assert_test_share_near_one_fifth(split_labels, group_keys):
    for _, group in split_labels.groupby(group_keys):
        assert (
            abs((group == "test").sum() - len(group) / 5)
            <= 2 * math.sqrt(len(group)) + 1
        )


def assert_near_rank(estimate, percentile, values):
    fraction = percentile / 100
    assert (values < estimate - 1e-9).sum() <= (fraction + 0.002) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (fraction - 0.002) * len(values) - 1


def test_star_schema_contains_each_record_once(spark, data_dir, workspace):
    houses = to_indexed_pandas(
        prep_star_schema(spark, data_dir, seed=REPEATING_SEED, workspace=workspace)
    )
    records = (
        query(data_dir, "-- uses: records\nFROM records")
        .sort_values("record_id")
        .drop(columns="record_id")
    )
    assert list(houses.index) == list(range(len(records)))
    assert np.array_equal(houses[records.columns], records, equal_nan=True)

    sale_dates = pd.to_datetime(houses.sale_date).dt
    for date_part in ("year", "month", "day", "day_of_week", "day_of_year"):
        assert list(houses[date_part]) == list(getattr(sale_dates, date_part))
    assert houses.sale_date.between(date(2021, 1, 1), date(2021, 12, 30)).all()
    for month, actual_count in houses.month.value_counts().items():
        expected_count = (
            len(houses) * (calendar.monthrange(2021, month)[1] - (month == 12)) / 364
        )
        assert abs(actual_count - expected_count) <= 5 * math.sqrt(expected_count) + 1

    vacation_dates = [
        row.vacation_date
        for row in workspace.table(SILVER, "vacations").read().collect()
    ]
    assert len(set(vacation_dates)) < len(vacation_dates) == 15
    assert list(houses.is_vacation) == list(houses.sale_date.isin(vacation_dates))
    assert workspace.table_names(SILVER) == [
        "dates",
        "house_data",
        "house_sells",
        "vacations",
    ]
    assert workspace.has_database(GOLD)


def test_star_schema_is_independent_of_input_order(spark, odd_dir, tmp_path, workspace):
    expected = prep_star_schema(spark, odd_dir, workspace=workspace).toArrow()
    reversed_dir = write_tables(
        tmp_path, housing_raw=make_edge_case_tables(seed=1)["housing_raw"][::-1]
    )
    assert_same_rows(
        prep_star_schema(spark, reversed_dir, workspace=workspace), expected
    )


def test_incremental_load_continues_id_sequence(spark, tmp_path, workspace):
    data_dir = write_tables(tmp_path, housing_raw=[{"record_id": 9}, {"record_id": 5}])
    append_new_houses(spark, data_dir, workspace=workspace)
    append_input_file(data_dir, "housing_raw", [{"record_id": 7}])
    houses = to_indexed_pandas(
        append_new_houses(spark, data_dir, workspace=simulate_restart(workspace))
    )
    assert houses.record_id.to_dict() == {0: 5, 1: 9, 2: 7}


def test_sales_load_is_idempotent_and_preserves_existing_files(spark, workspace):
    def make_sales_df(*sale_dates):
        return create_dataframe(
            spark,
            (make_sale(1, sale_date) for sale_date in sale_dates),
            SCHEMAS["house_sells"],
        )

    fact_table = workspace.table(SILVER, "sales")
    load_sales(fact_table, make_sales_df("2021-01-31", "2021-02-01", None), load_no=1)
    existing_files = set(fact_table.read().inputFiles())
    for _ in range(2):
        load_sales(fact_table, make_sales_df("2021-02-02", "2021-02-02"), load_no=2)
    assert existing_files < set(fact_table.read().inputFiles())
    assert dict(fact_table.read().groupBy("yyyy_mm").count().collect()) == {
        "2021-01": 1,
        "2021-02": 3,
        "unknown": 1,
    }


def test_holdout_is_exactly_one_fifth_and_evenly_distributed(spark, data_dir):
    assignments = to_indexed_pandas(split_train_test(spark, data_dir))
    sales = query(
        data_dir,
        "FROM house_sells WHERE sale_date BETWEEN '2021-01-06' AND '2021-06-30'",
    )
    assert set(assignments.index) == set(sales.sale_id)
    assert (assignments.split == "test").sum() == math.ceil(len(assignments) / 5)
    assert_test_share_near_one_fifth(
        assignments.split, pd.to_datetime(assignments.sale_date).dt.month
    )
    assert_test_share_near_one_fifth(
        assignments.split, np.arange(len(assignments)) * 10 // len(assignments)
    )


def test_split_assignments_are_stable_when_sales_are_added(spark, data_dir, tmp_path):
    earlier_sales = duckdb_result(
        data_dir, "FROM house_sells WHERE recorded_at < '2021-07-01'"
    ).to_pylist()
    earlier = to_indexed_pandas(
        split_stable_under_growth(
            spark, write_tables(tmp_path, house_sells=earlier_sales)
        )
    )
    current = to_indexed_pandas(split_stable_under_growth(spark, data_dir))
    sale_months = query(
        data_dir,
        "SELECT DISTINCT sale_id, date_trunc('month', sale_date) AS month FROM house_sells",
    )

    assert set(current.index) == set(sale_months.sale_id)
    assert (
        current.split[current.seen_earlier].to_dict()
        == current.earlier_split.dropna().to_dict()
        == earlier.split.to_dict()
    )
    assert_test_share_near_one_fifth(current.split, np.zeros(len(current)))
    assert_test_share_near_one_fifth(
        current.split, sale_months.set_index("sale_id").month
    )


def test_approx_source_profile_is_within_tolerance(spark, data_dir):
    records = query(data_dir, "-- uses: records\nFROM records")
    profile = approx_source_profile(spark, data_dir).collect()
    assert (
        len({(row.column_name, row.percentile) for row in profile})
        == len(profile)
        == 63
    )
    for row in profile:
        values = records[row.column_name].dropna()
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.quantile <= row.max_value
        assert_near_rank(row.quantile, row.percentile, values)


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    scored_sales = query(
        data_dir, "-- uses: scored_sales\nFROM scored_sales WHERE error IS NOT NULL"
    )
    abs_errors_by_month = dict(
        list(scored_sales.error.abs().groupby(scored_sales.sale_date.dt.month))
    )
    estimates = approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (month, pct) for month in abs_errors_by_month for pct in (50, 90, 99)
    ]
    for row in estimates:
        assert row.pairs == len(abs_errors_by_month[row.month])
        assert_near_rank(row.abs_error, row.percentile, abs_errors_by_month[row.month])


def test_approx_distinct_house_counts_are_within_tolerance(spark, data_dir):
    sales = query(
        data_dir,
        "FROM house_sells WHERE year(sale_date) = 2021 AND house_id IS NOT NULL",
    )
    estimates = to_indexed_pandas(approx_houses_per_window(spark, data_dir))
    assert list(estimates.index) == list(range(1, 13))
    for month, row in estimates.iterrows():
        monthly_ids = sales.house_id[sales.sale_date.dt.month == month]
        ytd_ids = sales.house_id[sales.sale_date.dt.month <= month]
        assert row.sale_rows == len(monthly_ids)
        assert (row.houses, row.houses_to_date) == pytest.approx(
            (monthly_ids.nunique(), ytd_ids.nunique()), rel=0.03
        )


def test_profiles_of_empty_tables_return_zero_count_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert [row[2:] for row in approx_source_profile(spark, data_dir).collect()] == [
        (0, None, None, None)
    ] * 63
    assert [row[1:] for row in approx_houses_per_window(spark, data_dir).collect()] == [
        (0, 0, 0)
    ] * 12
