"""Tests for run reports on metric logs with skewed run IDs or incomplete entries."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from pricewright.plans.run_reports import (
    best_checkpoints,
    early_stop_points,
    run_overview,
)
from pricewright.sources.files import read_table
from pricewright.statements import duckdb_statements
from pricewright.tracking.logs import summarize_runs
from tests.support import NEW_YEAR, version, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")

EXPECTED_FROM_CORRUPT_LOG = {
    early_stop_points: [
        ("copied", 6, 5, 2, 4.0, 1),
        ("diverged", 4, 3, None, None, 1),
        ("untimed", 2, None, 2, 1.5, 0),
        ("zero", 2, None, 1, 0.0, 0),
    ],
    best_checkpoints: [
        ("copied", 2, 2, 2.0, 4.0, 1),
        ("diverged", 0, None, None, None, None),
        ("untimed", 1, 7, 6.0, None, 0),
    ],
    run_overview: [
        *[("copied", None, None, None, None, 6, 3.0, 2.0, False, 2)] * 2,
        ("diverged", None, None, None, None, 4, 1.0, None, False, 0),
        ("silent", None, None, None, None, 0, None, None, False, 1),
        ("unnumbered", None, None, None, None, 1, None, None, False, 0),
        *[("untimed", None, None, None, None, 3, 1.5, 6.0, True, 0)] * 2,
        (None, None, None, None, None, 0, None, None, False, 0),
    ],
}


def make_metric_entry(
    run_id: str | None,
    metric: str | None,
    epoch_no: int | None,
    value: float | None,
    offset_seconds=0,
) -> dict:
    columns = ("run_id", "metric_name", "epoch_no", "metric_value", "logged_at")
    logged_at = (
        None if offset_seconds is None else NEW_YEAR + timedelta(seconds=offset_seconds)
    )
    return dict(zip(columns, (run_id, metric, epoch_no, value, logged_at)))


def make_metric_curve(
    run_id: str | None, metric: str | None, *values: float | None
) -> list[dict]:
    return [
        make_metric_entry(run_id, metric, epoch_no, value)
        for epoch_no, value in enumerate(values, 1)
    ]


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a skewed metric log with two hot runs and one short run.

    One hot run logs the same five epochs repeatedly. The other has its best epoch in one slice
    and its early stopping point in the next.
    """
    entries = []
    for metric in ("loss", "val_loss"):
        entries += [
            make_metric_entry("revised", metric, second % 5, float(second % 7), second)
            for second in range(8000)
        ]
        entries += [
            make_metric_entry("long", metric, epoch_no, float(abs(epoch_no - 65_534)))
            for epoch_no in range(62_000, 70_000)
        ]
        entries += make_metric_curve("short", metric, 3.0, 2.0, 2.5)
    runs = [{"run_id": run_id} for run_id in ("revised", "long", "short")]
    return write_tables(
        tmp_path_factory.mktemp("hot"), files=3, run_metrics=entries, runs=runs
    )


@pytest.fixture(scope="module", params=[1, 4000], ids=["ordinary runs", "hot runs"])
def damaged_dir(request, tmp_path_factory):
    # The missing values and duplicates in these rows are synthetic test data.
    entries = [
        *make_metric_curve("copied", "loss", 5.0, 4.0, 4.0, 4.0, 4.0, 3.0),
        *make_metric_curve("copied", "val_loss", 3.0, 2.0, 2.0) * 2,
        *make_metric_curve("diverged", "loss", None, math.nan, math.inf, 1.0),
        *make_metric_curve("diverged", "val_loss", -math.inf),
        *make_metric_curve("zero", "loss", -0.0, 0.0),
        *make_metric_curve("zero", None, -1.0),
        *make_metric_curve(None, "loss", 1.0, 2.0),
        *make_metric_curve(None, "val_loss", 1.0, 2.0),
        make_metric_entry("unnumbered", "loss", None, 1.0),
        make_metric_entry("unnumbered", "val_loss", None, 1.0),
        make_metric_entry("untimed", "loss", None, 0.5),
        make_metric_entry("untimed", "loss", 1, 2.0),
        *(
            make_metric_entry("untimed", "loss", epoch_no, value, None)
            for epoch_no, value in [(1, 1.0), (2, 3.0), (2, 1.5)]
        ),
        make_metric_entry("untimed", "val_loss", 7, 6.0, None),
    ]
    run_ids = ("copied", "copied", "diverged", "silent", "unnumbered", "untimed", None)
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        files=3,
        run_metrics=entries * request.param,
        runs=[{"run_id": run_id} for run_id in run_ids],
        run_models=[{"run_id": run_id} for run_id in ("untimed", "untimed", None)],
        model_registry=[
            version(1, "None", run_id)
            for run_id in ("copied", "copied", "silent", "purged", None)
        ],
    )


def test_only_hot_runs_span_multiple_partitions(spark, hot_dir):
    def select_partition_info(entries_df, gathered):
        return entries_df.select(
            "run_id",
            lit(gathered).alias("gathered"),
            spark_partition_id().alias("partition"),
        )

    partition_info_df = summarize_runs(
        read_table(spark, hot_dir, "run_metrics"), ["loss"], select_partition_info
    )
    distribution_df = partition_info_df.groupBy("run_id", "gathered").agg(
        count("*"), count_distinct("partition") > 1
    )
    expected = [
        ("long", False, 8000, True),
        ("revised", False, 8000, True),
        ("short", True, 3, False),
    ]
    assert sorted(distribution_df.collect()) == expected


@pytest.mark.parametrize("job", EXPECTED_FROM_CORRUPT_LOG)
def test_reports_handle_incomplete_and_duplicate_entries(spark, damaged_dir, job):
    # Compare as strings to distinguish -0.0 from 0.0.
    assert str(sorted(map(tuple, job(spark, damaged_dir).collect()), key=str)) == str(
        EXPECTED_FROM_CORRUPT_LOG[job]
    )
