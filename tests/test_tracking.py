"""Tests for experiment tracking, model versioning and cleanup."""

from __future__ import annotations

import pytest

from pricewright.errors import KeyViolationError, ModelUnavailableError, ParameterError
from pricewright.learning.training import NetworkSettings, Schedule
from pricewright.plans.evaluation import evaluate_model
from pricewright.plans.feature_tables import date_features
from pricewright.plans.fitting import fit_history, train_price_model
from pricewright.plans.inputs import HousingData
from pricewright.plans.live_runs import close_abandoned_runs, train_with_live_runs
from pricewright.plans.optimizers import resume_stopped_fit
from pricewright.plans.run_reports import run_overview
from pricewright.plans.scoring import score_sales
from pricewright.plans.teardown import clean_up
from pricewright.plans.tuning import refit_best_logged_trial
from pricewright.plans.versions import (
    promote_staging_model,
    register_model_versions,
    stage_model,
)
from pricewright.sources.workspace import GOLD, SILVER, Workspace
from pricewright.tracking.tracker import TRACKING_TABLES, Run, Tracker
from tests.support import (
    Stop,
    to_indexed_pandas,
    constant_model,
    duckdb_result,
    house,
    logged_runs,
    mse,
    simulate_restart,
    make_sale,
    version,
    write_tables,
)


def test_experiment_names_ignore_trailing_slashes_and_are_case_sensitive(workspace):
    tracker = Tracker(workspace)
    trailing_slash, no_slash, different_case, double_slash = map(
        tracker.experiment, ("/a/b/", "/a/b", "/a/B", "/a/b//")
    )
    assert trailing_slash == no_slash == double_slash != different_case


def test_versions_increment_per_model_and_registration_is_idempotent(workspace):
    tracker = Tracker(workspace)
    registrations = [
        ("flat", "first"),
        ("flat", "second"),
        ("villa", "second"),
        ("flat", "first"),
    ]
    assert [tracker.register(name, run_id) for name, run_id in registrations] == [
        1,
        2,
        1,
        1,
    ]
    with pytest.raises(KeyViolationError):
        tracker.add_versions(tracker.registry().versions_of("villa"))
    assert tracker.read("model_registry").count() == 3


def test_stage_transition_requires_known_version_and_stage(workspace):
    Tracker(workspace).register("housing", "run")
    with pytest.raises(ModelUnavailableError):
        stage_model(workspace, version=2)
    with pytest.raises(ParameterError):
        stage_model(workspace, version=1, stage="Retired")
    assert (
        stage_model(workspace, version=1, stage="Archived").first().model_stage
        == "Archived"
    )


def test_trained_model_is_registered_promoted_and_used_across_jobs(
    spark, sample_dir, workspace
):
    train_price_model(
        spark,
        sample_dir,
        end="2021-11-30",
        schedule=Schedule(max_epochs=3),
        workspace=workspace,
    )
    run_ids = logged_runs(Tracker(workspace)).index
    assert list(
        to_indexed_pandas(run_overview(spark, sample_dir, workspace=workspace)).epochs[
            run_ids
        ]
    ) == [3, 3]

    new_versions = (
        register_model_versions(
            spark, sample_dir, workspace=simulate_restart(workspace)
        )
        .where("is_new")
        .collect()
    )
    new_versions = [row for row in new_versions if row.run_id in run_ids]
    assert [row.model_name for row in new_versions] == ["housing"] * 2
    latest_version = max(row.model_version for row in new_versions)
    stage_model(workspace, version=latest_version)
    comparison = to_indexed_pandas(
        promote_staging_model(spark, sample_dir, workspace=workspace)
    )
    assert list(comparison.index[comparison.stage_after == "Production"]) == [
        latest_version
    ]

    scored_df = score_sales(
        spark, sample_dir, stage="Production", workspace=simulate_restart(workspace)
    )
    assert mse(scored_df.dropna().toPandas()) == pytest.approx(
        comparison.mse[latest_version]
    )


def test_register_model_versions_is_idempotent(spark, odd_dir, workspace):
    first_result = register_model_versions(
        spark, odd_dir, workspace=workspace
    ).collect()
    rerun_result = register_model_versions(
        spark, odd_dir, workspace=simulate_restart(workspace)
    ).collect()
    assert any(row.is_new for row in first_result) and not any(
        row.is_new for row in rerun_result
    )
    assert sorted(row[:4] for row in rerun_result) == sorted(
        row[:4] for row in first_result
    )


@pytest.mark.parametrize(
    ("staging_price", "stages"),
    [
        (2.5, ["Archived", "Archived", "Production"]),
        (1.0, ["Production", "Production", "Staging"]),
    ],
    ids=["better", "equally good"],
)
def test_staging_model_is_promoted_only_if_it_outperforms_production(
    spark, tmp_path, workspace, staging_price, stages
):
    data_dir = write_tables(
        tmp_path,
        house_data=[house(1)],
        house_sells=[make_sale(1, "2021-12-01", price=2.0)],
        run_models=[constant_model("old", 3.0), constant_model("new", staging_price)],
        model_registry=[
            version(1, "Production", "new"),
            version(2, "Production", "old"),
            version(3, "Staging", "new"),
            version(2, "Production", "old", name="Housing"),
        ],
    )
    assert (
        list(
            to_indexed_pandas(
                promote_staging_model(spark, data_dir, workspace=workspace)
            ).stage_after
        )
        == stages
    )
    assert (
        Tracker(workspace).registry().versions_of("Housing").first().model_stage
        == "Production"
    )


def test_cleanup_removes_only_housing_artifacts(spark, odd_dir, workspace):
    data = HousingData(spark, odd_dir)
    other_workspace = Workspace.isolated(spark)
    Tracker(workspace).adopt({name: data.table(name) for name in TRACKING_TABLES})
    date_features(spark, odd_dir, workspace=workspace)
    for table in (
        workspace.table(SILVER, "any"),
        workspace.table(GOLD, "any"),
        other_workspace.table(GOLD, "any"),
    ):
        table.replace(spark.range(1))

    source_tables = {
        name: duckdb_result(odd_dir, f"FROM {name}").to_pandas()
        for name in TRACKING_TABLES
    }
    delete_masks = {
        name: source_tables[name].experiment_id.isin([0, 1])
        for name in ("experiments", "runs")
    }
    delete_masks["model_registry"] = (
        source_tables["model_registry"].model_name == "housing"
    )
    for name in ("run_params", "run_metrics", "run_models"):
        delete_masks[name] = source_tables[name].run_id.isin(
            source_tables["runs"].run_id[delete_masks["runs"]]
        )
    retained_counts = {name: (~mask).sum() for name, mask in delete_masks.items()}

    assert set(clean_up(workspace).collect()) == {
        (name, len(source_tables[name]), retained_counts[name], 0)
        for name in source_tables
    }
    assert set(clean_up(simulate_restart(workspace)).collect()) == {
        (name, retained_counts[name], retained_counts[name], 0)
        for name in source_tables
    }
    assert other_workspace.table(GOLD, "any").read().count() == 1


def test_evaluation_appends_to_run_history_in_persistent_workspace(
    spark, sample_dir, workspace
):
    evaluation = to_indexed_pandas(
        evaluate_model(spark, sample_dir, workspace=workspace)
    )
    tracker = Tracker(workspace)
    (run,) = logged_runs(tracker).itertuples()
    assert int(run.model_version) == HousingData(spark, sample_dir).production().version
    assert (run.run_status, run.scoring_window) == (
        "FINISHED",
        "2021-12-01..2021-12-31",
    )
    metrics_df = (
        tracker.read("run_metrics")
        .where(f"run_id = '{run.Index}'")
        .select("metric_name", "metric_value")
    )
    assert dict(metrics_df.collect()) == {
        "_".join(name_parts): value for name_parts, value in evaluation.stack().items()
    }

    previous_run_count = duckdb_result(sample_dir, "FROM runs").num_rows
    assert (
        run_overview(spark, sample_dir, workspace=simulate_restart(workspace)).count()
        == previous_run_count + 1
    )
    assert refit_best_logged_trial(
        spark, sample_dir, schedule=Schedule(max_epochs=1), workspace=workspace
    ).first()


def test_failed_run_is_upserted_without_rewriting_existing_files(workspace):
    tracker = Tracker(workspace)
    run = Run(1, {"seed": 3})
    tracker.log(Run(1))
    previous_files = set(tracker.read("runs").inputFiles())
    with pytest.raises(Stop), tracker.running(run):
        running = logged_runs(tracker).loc[run.run_id]
        raise Stop
    failed = logged_runs(Tracker(simulate_restart(workspace))).loc[run.run_id]
    assert (running.run_status, running.seed, running.isna().ended_at) == (
        "RUNNING",
        "3",
        True,
    )
    assert (
        failed.run_status == "FAILED"
        and failed.ended_at > failed.started_at == running.started_at
    )
    assert previous_files < set(tracker.read("runs").inputFiles())


def test_metrics_are_logged_after_each_epoch_during_training(spark, odd_dir):
    settings = NetworkSettings(4, 3, 0.5, "Adadelta")
    schedule = Schedule(max_epochs=2)
    snapshots = train_with_live_runs(
        spark, odd_dir, settings=settings, schedule=schedule
    ).collect()
    assert [row[1:3] for row in snapshots] == [
        (0, "RUNNING"),
        (1, "RUNNING"),
        (2, "RUNNING"),
        (2, "FINISHED"),
    ]
    assert {row[3:7] for row in snapshots} == {(4, 3, "Adadelta", 0.5)}
    assert {row.saved_runs for row in snapshots} == {
        duckdb_result(odd_dir, "FROM runs").num_rows + 1
    }
    assert snapshots[0].loss is None and all(
        row.loss == row.mse != row.val_loss == row.val_mse for row in snapshots[1:]
    )


def test_close_abandoned_runs_is_idempotent(spark, sample_dir, workspace):
    first_result = to_indexed_pandas(
        close_abandoned_runs(spark, sample_dir, workspace=workspace)
    )
    files = set(Tracker(workspace).read("runs").inputFiles())
    rerun_result = to_indexed_pandas(
        close_abandoned_runs(spark, sample_dir, workspace=workspace)
    )
    assert first_result.was_closed.any() and rerun_result.equals(
        first_result.assign(was_closed=False)
    )
    assert files == set(Tracker(workspace).read("runs").inputFiles())


def test_cleanup_removes_checkpoints_and_deleted_history_is_not_reimported(
    spark, odd_dir, workspace
):
    for job in (train_price_model, fit_history):
        job(spark, odd_dir, schedule=Schedule(max_epochs=1), workspace=workspace)
    resume_stopped_fit(spark, odd_dir, steps=1, workspace=workspace)
    checkpoints = Tracker(workspace).table("run_checkpoints")
    assert checkpoints.read().count() == 3

    retained_counts = to_indexed_pandas(clean_up(workspace)).rows_after
    assert checkpoints.read().isEmpty()
    data = HousingData(spark, odd_dir, workspace)
    data.tracker()
    assert {
        name: data.table(name).count() for name in TRACKING_TABLES
    } == retained_counts.to_dict()
