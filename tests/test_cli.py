"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from pricewright import cli
from pricewright.jobs import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {*JOBS, "clean_up"} <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "preview")
    options = [
        "--window",
        "2021-03-01..2021-03-31",
        "--rows",
        "5",
        "--output",
        output_path,
    ]
    assert cli.main(["preview_sales_window", small_dir, *options]) == 0
    assert [
        row.sale_date.month for row in spark.read.parquet(output_path).collect()
    ] == [3] * 5


def test_accepts_hyperparameter_and_training_schedule_options(
    spark, small_dir, tmp_path
):
    options = [
        "--dense-l1",
        "5",
        "--optimizer",
        "Adadelta",
        "--max-epochs",
        "1",
        "--output",
        str(tmp_path / "run"),
    ]
    assert cli.main(["train_with_live_runs", small_dir, *options]) == 0
    run = (
        spark.read.parquet(str(tmp_path / "run"))
        .filter("run_status = 'FINISHED'")
        .first()
    )
    assert (run.dense_l1, run.dense_l2, run.optimizer, run.epoch_no) == (
        5,
        20,
        "Adadelta",
        1,
    )


def test_populates_and_cleans_up_workspace(spark, small_dir, tmp_path):
    workspace_args = ["--workspace", str(tmp_path), "--prefix", "cli_"]
    assert cli.main(["date_features", small_dir, *workspace_args]) == 0
    assert spark.table("cli_feature_store.date_features").count() == 365
    assert cli.main(["clean_up", *workspace_args]) == 0
    assert not spark.catalog.databaseExists("cli_feature_store")


def test_validation_error_prints_single_line(small_dir, capsys):
    assert cli.main(["score_sales", small_dir, "--stage", "Archived"]) == 1
    assert (
        capsys.readouterr().err
        == "pricewright: stage must be one of None, Staging, Production, not 'Archived'\n"
    )


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("early_stop_points", "--patience"),
        ("observed_vs_predicted", "--bin-width"),
        ("adaptive_search", "--trials"),
    ],
)
def test_size_options_must_be_positive(small_dir, capsys, job, option):
    assert cli.main([job, small_dir, option, "0"]) == 1
    assert "must be above 0" in capsys.readouterr().err


def test_reports_invalid_date_in_window(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["training_set", small_dir, "--window", "2021-03-01..2021-02-30"])
    assert "not a real day" in capsys.readouterr().err
