"""Tests for streaming jobs with incremental file arrivals and failures before a batch is committed."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from pricewright.plans.loads import append_new_houses
from pricewright.plans.scoring import score_sales
from pricewright.sources.workspace import FEATURE_STORE, TRACKING, Table
from pricewright.statements import duckdb_statements
from pricewright.streaming.features import stream_house_features
from pricewright.streaming.runs import stream_run_progress
from pricewright.streaming.sales import (
    stream_daily_error,
    stream_ingest_sales,
    stream_score_sales,
)
from pricewright.streaming.training import stream_continued_training
from tests.support import (
    NEW_YEAR,
    Stop,
    to_indexed_pandas,
    complete_sales,
    append_input_file,
    duckdb_result,
    house,
    income_model,
    local_path,
    mse,
    simulate_restart,
    make_sale,
    stop,
    version,
    write_tables,
)

SOURCES = {
    stream_ingest_sales: "house_sells",
    stream_score_sales: "house_sells",
    stream_daily_error: "house_sells",
    stream_house_features: "house_updates",
    stream_run_progress: "run_metrics",
}


@contextmanager
def stopping_after_batch(last_batch_id):
    """Inject and expect a stream failure after batch `last_batch_id` is written but before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_handler):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == last_batch_id:
                raise Stop

        return original_foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


def get_expected_result(job, data_dir):
    return duckdb_result(data_dir, duckdb_statements()[job.__name__])


def test_best_loss_is_recomputed_after_metric_update(spark, tmp_path, workspace):
    def make_loss_record(epoch_no, value, day=1, run_id="run"):
        columns = ("run_id", "metric_name", "epoch_no", "metric_value", "logged_at")
        return dict(
            zip(columns, (run_id, "loss", epoch_no, value, datetime(2021, 1, day)))
        )

    metrics = [
        make_loss_record(1, 1.0),
        make_loss_record(2, 4.0),
        make_loss_record(3, 2.0),
        make_loss_record(9, 3.0),
        make_loss_record(1, None, run_id="other"),
    ]
    data_dir = write_tables(tmp_path, run_metrics=metrics)
    diverged_row = ("other", 1, None, None, None, "diverged")
    before = stream_run_progress(spark, data_dir, workspace=workspace).collect()
    assert sorted(before) == [diverged_row, ("run", 9, 3.0, 1, 1.0, "stalled")]

    append_input_file(data_dir, "run_metrics", [make_loss_record(1, 5.0, day=2)])
    after = stream_run_progress(spark, data_dir, workspace=workspace).collect()
    assert sorted(after) == [diverged_row, ("run", 9, 3.0, 3, 2.0, "improving")]


def test_scoring_uses_updated_houses_appended_houses_and_ingested_sales(
    spark, tmp_path, workspace
):
    def predict_prices():
        return to_indexed_pandas(
            score_sales(spark, data_dir, workspace=workspace)
        ).predicted_price.to_dict()

    data_dir = write_tables(
        tmp_path / "given",
        house_data=[house(house_id) for house_id in range(200)],
        housing_raw=[house(None, record_id=1, med_inc=7.0)],
        run_models=[income_model("income")],
        model_registry=[version(1, "None", "income")],
    )
    landing_dir = write_tables(
        tmp_path / "new",
        house_sells=[
            make_sale(1, "2021-12-01"),
            make_sale(2, "2021-12-02", house_id=200),
        ],
    )
    stream_ingest_sales(spark, landing_dir, workspace=workspace)
    files = set()
    for income in (2, 3):
        updates = [
            house(house_id, med_inc=income, update_id=income, changed_at=NEW_YEAR)
            for house_id in range(150)
        ]
        append_input_file(data_dir, "house_updates", updates)
        stream_house_features(spark, data_dir, workspace=workspace)
        previous_files = files
        files = set(
            workspace.table(FEATURE_STORE, "house_features").read().inputFiles()
        )
        assert previous_files < files
    append_new_houses(spark, data_dir, workspace=workspace)
    assert predict_prices() == {1: 3.0, 2: 7.0}


def test_batch_of_new_runs_does_not_read_or_rewrite_previous_runs(
    spark, tmp_path, workspace
):
    def ingest_runs(run_ids):
        metric = {
            "metric_name": "loss",
            "epoch_no": 1,
            "metric_value": 1.0,
            "logged_at": NEW_YEAR,
        }
        append_input_file(
            tmp_path,
            "run_metrics",
            [metric | {"run_id": str(run_id)} for run_id in run_ids],
        )
        assert (
            stream_run_progress(spark, str(tmp_path), workspace=workspace).count()
            == run_ids.stop
        )
        return set(workspace.table(TRACKING, "run_progress").read().inputFiles())

    previous_files = ingest_runs(range(100))
    for file in workspace.table(TRACKING, "arrived_losses").read().inputFiles():
        local_path(file).write_text(
            "corrupted for the test, so that reading it again would fail"
        )
    assert previous_files < ingest_runs(range(100, 200))


@pytest.fixture
def before_any_sale(sample_dir, tmp_path):
    """Return an input directory with the sample houses and models, plus the sales records to append later."""
    table_names = ("house_sells", "house_data", "run_models", "model_registry")
    tables = {
        name: duckdb_result(sample_dir, f"FROM {name}").to_pylist()
        for name in table_names
    }
    sales = tables.pop("house_sells")
    return write_tables(tmp_path, **tables), sales


def test_continued_training_processes_rows_exactly_once_and_reduces_mse(
    spark, before_any_sale, workspace
):
    data_dir, sales = before_any_sale
    append_input_file(data_dir, "house_sells", sales[:15_000])
    with stopping_after_batch(0):
        stream_continued_training(spark, data_dir, workspace=workspace)

    append_input_file(data_dir, "house_sells", sales[15_000:])
    result = to_indexed_pandas(
        stream_continued_training(
            spark, data_dir, workspace=simulate_restart(workspace)
        )
    )
    train_ids = set(complete_sales(data_dir, "2021-01-01", "2021-11-30").index)
    assert set(result.trained_rows) == {
        sum(row["sale_id"] in train_ids for row in sales)
    }
    assert result.price.equals(
        complete_sales(data_dir, "2021-12-01", "2021-12-31").price
    )
    assert mse(result, "prediction_after") < mse(result, "prediction_before")


def test_continued_training_reduces_december_mse_when_sales_arrive_in_reverse_order(
    spark, sample_dir, before_any_sale
):
    data_dir, sales = before_any_sale
    train_ids = set(complete_sales(sample_dir, "2021-01-01", "2021-11-30").index)
    train_sales = [row for row in sales if row["sale_id"] in train_ids]
    train_sales.sort(
        key=lambda row: (f"{row['recorded_at']:%Y-%m}", row["sale_date"]), reverse=True
    )
    append_input_file(
        data_dir,
        "house_sells",
        [row for row in sales if row["sale_id"] not in train_ids],
    )
    for batch in batched(train_sales, len(train_sales) // 12 + 1):
        append_input_file(data_dir, "house_sells", batch)
    result = to_indexed_pandas(
        stream_continued_training(spark, data_dir, files_per_batch=1)
    )
    assert mse(result, "prediction_after") < 0.5 * mse(result, "prediction_before")
