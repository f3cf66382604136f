"""Tests for hyperparameter tuning jobs: holdout accuracy, trial logging and model registration."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from pricewright.errors import TrainingError
from pricewright.learning.training import Schedule
from pricewright.plans import tuning
from pricewright.plans.tuning import (
    adaptive_search,
    hyperparameter_search,
    refit_best_logged_trial,
    resume_search,
    tune_register_predict,
)
from pricewright.sources.schemas import HOUSE_COLUMNS
from pricewright.tracking.logs import SETTINGS, parse_trials
from pricewright.tracking.tracker import Tracker
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stop,
    to_indexed_pandas,
    read_complete_records,
    duckdb_result,
    linear_mse,
    logged_runs,
    mse,
    write_tables,
)


@pytest.fixture(scope="module")
def records(sample_dir):
    return read_complete_records(sample_dir)


def logged_trials(workspace):
    tracker = Tracker(workspace)
    trials = to_indexed_pandas(
        parse_trials(tracker.read("runs"), tracker.read("run_params"))
    )
    return trials[trials.index.isin(logged_runs(tracker).index)].sort_values(
        "test_loss"
    )


def get_distinct_settings(df):
    return df[list(SETTINGS)].drop_duplicates().to_dict("records")


def assert_beats_least_squares(result, records):
    is_test = result.split == "test"
    assert result.price.equals(records.price) and set(result.split) == {"train", "test"}
    assert is_test.sum() == math.ceil(len(records) / 5)
    assert mse(result[is_test]) < 0.7 * linear_mse(
        records[~is_test], records[is_test], HOUSE_COLUMNS
    )


def test_random_search_logs_all_trials_and_beats_least_squares(
    spark, sample_dir, records, workspace
):
    trials = to_indexed_pandas(
        hyperparameter_search(spark, sample_dir, workspace=workspace)
    )
    assert list(trials.index) == list(range(1, 31))
    assert list(trials.index[trials.is_best]) == [trials.test_loss.idxmin()]
    assert set(trials.test_rows) == {math.ceil(len(records) / 5)}
    assert trials.test_loss.min() < 0.7 * linear_mse(records, records, HOUSE_COLUMNS)

    logged = logged_trials(workspace)
    tracker = Tracker(workspace)
    assert get_distinct_settings(logged) == get_distinct_settings(
        trials.sort_values("test_loss")
    )
    assert set(logged.parent_run_id) == set(logged_runs(tracker).index) - set(
        logged.index
    )
    metrics = tracker.read("run_metrics").toPandas()
    metric_counts = metrics[
        metrics.run_id.isin(logged.index)
    ].metric_name.value_counts()
    assert metric_counts.to_dict() == dict.fromkeys(
        ["loss", "val_loss", "mse", "val_mse"], 300
    )


def test_search_interrupted_in_third_wave_resumes_remaining_trials(
    spark, small_dir, workspace, monkeypatch
):
    original_run_trials = tuning.run_trials
    status_counts = []

    def fail_on_third_wave(examples, settings, *args):
        if 21 in settings:
            status_counts.append(
                logged_runs(Tracker(workspace)).run_status.value_counts().to_dict()
            )
            raise Stop
        return original_run_trials(examples, settings, *args)

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(tuning, "run_trials", fail_on_third_wave)
        adaptive_search(spark, small_dir, workspace=workspace)
    assert status_counts == [{"FINISHED": 20, "RUNNING": 11}]
    assert logged_runs(Tracker(workspace)).run_status.value_counts().to_dict() == {
        "FINISHED": 20,
        "FAILED": 11,
    }

    resumed = to_indexed_pandas(resume_search(spark, small_dir, workspace=workspace))
    assert (resumed.logged_run_id.count(), resumed.optimizer.count()) == (20, 10)


def test_tune_register_predict_limits_concurrent_trials(spark, odd_dir, workspace):
    tune_register_predict(
        spark,
        odd_dir,
        trials=3,
        parallelism=2,
        schedule=Schedule(max_epochs=1),
        workspace=workspace,
    )
    trials = (
        logged_runs(Tracker(workspace)).dropna(subset="trial_no").set_index("trial_no")
    )
    assert trials.started_at["2"] < trials.ended_at["1"] < trials.started_at["3"]


def test_low_learning_rate_adadelta_refit_beats_least_squares_on_large_dataset(
    spark, large_dir, tmp_path
):
    params = {
        "dense_l1": "20",
        "dense_l2": "20",
        "optimizer": "Adadelta",
        "learning_rate": "0.05",
        "eval_result": "1",
    }
    trial = {"run_id": "trial", "parent_run_id": "search", "run_status": "FINISHED"}
    records = read_complete_records(large_dir)
    data_dir = write_tables(
        tmp_path,
        runs=[trial],
        run_params=[
            trial | {"param_name": name, "param_value": value}
            for name, value in params.items()
        ],
        housing_raw=records.reset_index().to_dict("records"),
    )
    result = to_indexed_pandas(refit_best_logged_trial(spark, data_dir))
    is_test = result.split == "test"
    assert mse(result[is_test]) < linear_mse(
        records[~is_test], records[is_test], HOUSE_COLUMNS
    )


def test_adaptive_search_reduces_median_loss(spark, sample_dir):
    trials = to_indexed_pandas(adaptive_search(spark, sample_dir))
    median_loss_by_wave = trials.groupby("wave_no").test_loss.median()
    assert list(trials.wave_no) == [1] * 10 + [2] * 10 + [3] * 10
    assert list(trials.best_so_far) == list(trials.test_loss.cummin())
    assert median_loss_by_wave[3] < median_loss_by_wave[1]


def test_tuned_model_is_registered_as_next_version(
    spark, sample_dir, records, workspace
):
    result = to_indexed_pandas(
        tune_register_predict(spark, sample_dir, workspace=workspace)
    )
    assert_beats_least_squares(result, records)
    assert get_distinct_settings(result) == get_distinct_settings(
        logged_trials(workspace).head(1)
    )

    tracker = Tracker(workspace)
    prior_versions = duckdb_result(
        sample_dir, "FROM model_registry WHERE model_name = 'housing_tuned'"
    ).to_pandas()
    new_version = (
        tracker.registry()
        .versions_of("housing_tuned")
        .orderBy("model_version", ascending=False)
        .first()
    )
    assert (
        set(result.model_version)
        == {new_version.model_version}
        == {prior_versions.model_version.max() + 1}
    )
    assert new_version.model_stage == "None"
    assert float(logged_runs(tracker).eval_result[new_version.run_id]) == pytest.approx(
        mse(result[result.split == "test"])
    )


def test_refit_uses_best_logged_hyperparameters(spark, sample_dir, records):
    query = "-- uses: trials\nFROM trials WHERE COLUMNS(*) IS NOT NULL ORDER BY test_loss, run_id LIMIT 1"
    best_trial = duckdb_result(sample_dir, query).to_pandas()
    result = to_indexed_pandas(refit_best_logged_trial(spark, sample_dir))
    assert_beats_least_squares(result, records)
    assert set(result.trial_run_id) == set(best_trial.run_id) and get_distinct_settings(
        result
    ) == get_distinct_settings(best_trial)


def test_refit_raises_without_logged_trials(spark, tmp_path):
    with pytest.raises(TrainingError, match="no logged trial"):
        refit_best_logged_trial(spark, write_tables(tmp_path))


def test_resume_search_runs_only_missing_trials(spark, tmp_path, workspace):
    history = [
        ("older", "FINISHED", "0.1"),
        ("open", "FINISHED", "0.7"),
        ("open", "KILLED", "0.2"),
        ("open", "FINISHED", "nan"),
        ("open", "FINISHED", "0.6"),
        *[("complete", "FINISHED", "0.3")] * 4,
    ]
    runs, params = [], []
    for day, (search_id, status, eval_result) in enumerate(history, start=1):
        run = {
            "run_id": f"trial{day}",
            "experiment_id": 1,
            "started_at": datetime(2021, 3, day),
        }
        runs.append(run | {"parent_run_id": search_id, "run_status": status})
        params.append(
            {
                "run_id": f"trial{day}",
                "param_name": "eval_result",
                "param_value": eval_result,
            }
        )
    data_dir = write_tables(
        tmp_path,
        runs=runs,
        run_params=params,
        housing_raw=make_edge_case_tables(seed=1)["housing_raw"],
    )

    trials = to_indexed_pandas(
        resume_search(spark, data_dir, trials=4, workspace=workspace)
    )
    assert set(trials.parent_run_id) == {"open"}
    assert list(trials.logged_run_id) == ["trial2", "trial5", None, None]
    assert trials.logged_loss.dropna().to_dict() == {1: 0.7, 2: 0.6}
    assert list(trials.dropna(subset=[*SETTINGS, "new_loss"]).index) == [3, 4]
    assert set(
        to_indexed_pandas(
            resume_search(spark, data_dir, trials=4, workspace=workspace)
        ).parent_run_id
    ) == {"older"}
    assert resume_search(spark, data_dir, trials=4, workspace=workspace).isEmpty()
