"""Regression tests for the physical plan properties that keep jobs fast on large tables."""

from __future__ import annotations

import re

import pytest

from pricewright.plans.evaluation import largest_errors, observed_vs_predicted
from pricewright.plans.run_reports import (
    best_checkpoints,
    early_stop_points,
    experiment_leaderboard,
    run_overview,
)
from pricewright.plans.scoring import score_all_stages
from pricewright.plans.training_sets import preview_sales_window, training_set
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_training_set_pushes_down_filters_prunes_columns_and_shuffles_sales_once(
    spark, large_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(training_set(spark, large_dir))
    assert (
        "GreaterThanOrEqual(sale_date,2021-01-06), LessThanOrEqual(sale_date,2021-06-30)"
        in plan
    )
    assert not re.search("latitude|house_age|recorded_at|sale_id", plan)
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan)
        == [("house_id", "_salt")] * 2
    )
    assert plan.count("BroadcastExchange") == 1


def test_sales_preview_avoids_global_sort(spark, sample_dir):
    plan = get_executed_plan(preview_sales_window(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [score_all_stages, observed_vs_predicted, largest_errors]
)
def test_prediction_udf_is_evaluated_once(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", [early_stop_points, best_checkpoints])
def test_metric_log_is_scanned_once(spark, odd_dir, job):
    assert get_executed_plan(job(spark, odd_dir)).count("FileScan") == 1


@pytest.mark.parametrize("job", [early_stop_points, best_checkpoints])
def test_metric_log_is_shuffled_once_by_run_id(spark, odd_dir, job):
    plan = get_executed_plan(job(spark, odd_dir))
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert re.search(r"Exchange hashpartitioning\(run_id#\d+, \d+\)", plan)


def test_run_overview_shuffles_log_by_run_id_and_sorts_it_separately_from_joins(
    spark, odd_dir
):
    plan = get_executed_plan(run_overview(spark, odd_dir))
    assert not re.search(r"Exchange hashpartitioning\(.*epoch_no", plan)
    # One shuffle each for runs, results, models, the metric log, and the log summary combined with model versions.
    assert len(re.findall(r"Exchange hashpartitioning\(run_id#\d+, \d+\)", plan)) == 5
    assert plan.count("Join ") == 4


def test_leaderboard_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        get_executed_plan(experiment_leaderboard(spark, sample_dir)),
    )


def test_largest_errors_applies_native_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(largest_errors(spark, sample_dir))
    assert (
        re.search(r"WindowGroupLimit .* 20, Partial", plan) and "MapInArrow" not in plan
    )
