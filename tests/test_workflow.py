"""End-to-end tests of the pipeline from source records to predictions, including failure recovery."""

from __future__ import annotations

import pandas as pd
import pytest

from pricewright.learning.training import Schedule
from pricewright.plans import workflow
from pricewright.plans.feature_tables import build_feature_store
from pricewright.plans.fitting import train_price_model
from pricewright.plans.scoring import score_sales
from pricewright.plans.star_schema import prep_star_schema, star_check
from pricewright.plans.teardown import clean_up
from pricewright.plans.versions import register_model_versions
from pricewright.plans.workflow import source_to_predictions
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.workspace import FEATURE_STORE, GOLD
from pricewright.tracking.milestones import Milestones
from pricewright.tracking.tracker import Tracker
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stop,
    assert_same_rows,
    to_indexed_pandas,
    append_input_file,
    duckdb_result,
    linear_mse,
    mse,
    simulate_restart,
    stop,
)


def test_december_predictions_beat_least_squares(spark, sample_dir, workspace):
    result = to_indexed_pandas(
        source_to_predictions(spark, sample_dir, workspace=workspace)
    )
    sale_dates = pd.to_datetime(result.sale_date).dt
    houses = (
        duckdb_result(sample_dir, "-- uses: records\nFROM records")
        .sort_by("record_id")
        .to_pandas()
    )
    houses = houses.assign(
        month=sale_dates.month,
        day_of_year=sale_dates.day_of_year,
        predicted_price=result.predicted_price,
    )
    scorable_df = houses.dropna(subset=list(SALE_INPUTS))

    assert list(result.index) == list(houses.index) and set(result.model_version) == {1}
    assert list(result.predicted_price.dropna().index) == list(
        scorable_df.index[scorable_df.month == 12]
    )
    labeled_df = scorable_df.dropna(subset="price")
    train_df = labeled_df[labeled_df.month < 12]
    december_df = labeled_df[labeled_df.month == 12]
    assert mse(december_df) < linear_mse(train_df, december_df, SALE_INPUTS)
    assert workspace.table_names(FEATURE_STORE) == ["date_features", "house_features"]
    assert workspace.table_names(GOLD) == ["housing_preds"]


def test_restart_skips_completed_stages_and_cleanup_resets_them(
    spark, odd_dir, workspace, monkeypatch
):
    def run_pipeline():
        return source_to_predictions(
            spark,
            odd_dir,
            schedule=Schedule(max_epochs=2),
            workspace=simulate_restart(workspace),
        )

    original_record = Milestones.record
    stages_to_fail = {"train", "register"}

    def fail_before_recording(milestones, stage, result):
        if stage in stages_to_fail:
            stages_to_fail.remove(stage)
            raise Stop
        original_record(milestones, stage, result=result)

    with monkeypatch.context() as patched:
        patched.setattr(Milestones, "record", fail_before_recording)
        with pytest.raises(Stop):
            run_pipeline()
        for completed_step in (
            "save_star_schema",
            "save_feature_tables",
            "fit_network",
        ):
            patched.setattr(workflow, completed_step, stop)
        with pytest.raises(Stop):
            run_pipeline()
        resumed = run_pipeline().toArrow()
    prior_run_count = duckdb_result(odd_dir, "FROM runs").num_rows
    assert [
        Tracker(workspace).read(name).count() for name in ("runs", "model_registry")
    ] == [prior_run_count + 1, 1]

    clean_up(workspace)
    assert_same_rows(run_pipeline(), resumed)


def test_changed_seed_or_input_invalidates_previous_results(spark, tmp_path, workspace):
    def run_pipeline(seed):
        job_kwargs = {
            "seed": seed,
            "schedule": Schedule(max_epochs=1),
            "workspace": workspace,
        }
        return to_indexed_pandas(
            source_to_predictions(spark, str(tmp_path), **job_kwargs)
        )

    records = make_edge_case_tables(seed=1)["housing_raw"]
    append_input_file(tmp_path, "housing_raw", records[10:])
    first, second, third = map(run_pipeline, (1, 2, 1))
    assert not second.sale_date.equals(first.sale_date) and third.equals(
        first.assign(model_version=3)
    )

    append_input_file(tmp_path, "housing_raw", records[:10])
    assert list(run_pipeline(1).model_version) == [4] * len(records)


def test_stages_run_as_separate_jobs_from_source_records_only(
    spark, tmp_path, workspace
):
    def run_job(job, **job_kwargs):
        return job(
            spark, str(tmp_path), workspace=simulate_restart(workspace), **job_kwargs
        )

    append_input_file(
        tmp_path, "housing_raw", make_edge_case_tables(seed=1)["housing_raw"]
    )
    star_result = run_job(prep_star_schema).toArrow()
    assert_same_rows(run_job(star_check), star_result)
    run_job(build_feature_store)
    trained = to_indexed_pandas(
        run_job(train_price_model, schedule=Schedule(max_epochs=1))
    )
    run_job(register_model_versions)
    scored = to_indexed_pandas(
        run_job(score_sales, start="2021-01-06", end="2021-06-30")
    )
    assert scored.predicted_price[trained.index].equals(trained.predicted_price)
