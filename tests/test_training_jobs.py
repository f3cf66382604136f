"""Tests for training jobs: holdout accuracy, run logging and parity of exact methods with reference implementations."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from pricewright.errors import ModelUnavailableError, TrainingError
from pricewright.learning.training import NetworkSettings, Schedule, has_plateaued
from pricewright.plans import fitting
from pricewright.plans.baselines import linear_baseline, tree_baseline
from pricewright.plans.fitting import (
    checkpoint_to_predictions,
    cross_validate_network,
    fit_history,
    monthly_retrain_backtest,
    train_price_model,
    train_source_model,
    warm_start_fit,
)
from pricewright.plans.inputs import HousingData
from pricewright.plans.optimizers import optimizer_comparison, resume_stopped_fit
from pricewright.sources.schemas import HOUSE_COLUMNS, SALE_INPUTS
from pricewright.sources.workspace import GOLD
from pricewright.tracking.tracker import Tracker
from tests.support import (
    to_indexed_pandas,
    read_complete_records,
    complete_sales,
    constant_model,
    house,
    linear_mse,
    logged_runs,
    mse,
    make_sale,
    version,
    write_tables,
)

TRAINING_DAYS = ("2021-01-06", "2021-06-30")
DECEMBER = ("2021-12-01", "2021-12-31")


def assert_beats_least_squares(result, records, feature_columns, mse_column):
    is_test = result.split == "test"
    assert result.price.equals(records.price) and result.predicted_price.notna().all()
    assert is_test.sum() == math.ceil(len(records) / 5)
    assert list(result[mse_column].unique()) == [pytest.approx(mse(result[is_test]))]
    assert mse(result[is_test]) < 0.7 * linear_mse(
        records[result.split == "train"], records[is_test], feature_columns
    )


def collect_new_models(tracker):
    return (
        tracker.read("run_models")
        .where(col("run_id").isin(*logged_runs(tracker).index))
        .collect()
    )


def reference_gradient_descent(model, sales, optimizer, learning_rate):
    """Run ten full-batch steps in NumPy and return the loss history (including the initial loss) and final weights."""
    inputs = (
        sales[list(model.features)].to_numpy(float) - model.scaler.means
    ) / model.scaler.scales
    shapes = list(zip(model.layers, model.layers[1:]))
    split_indices = np.cumsum(
        [size for fan_in, fan_out in shapes for size in (fan_in * fan_out, fan_out)]
    )[:-1]

    def compute_loss_and_gradient(weights):
        params = np.split(weights, split_indices)
        matrices = [param.reshape(shape) for param, shape in zip(params[::2], shapes)]
        activations = [inputs]
        for matrix, bias in zip(matrices, params[1::2]):
            outputs = activations[-1] @ matrix + bias
            activations.append(outputs.clip(0))
        errors = outputs - sales[["price"]].to_numpy()
        delta, gradients = 2 * errors / len(errors), []
        for matrix, activation in reversed(list(zip(matrices, activations))):
            gradients = [(activation.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            delta = (delta @ matrix.T) * (activation > 0)
        return np.mean(errors**2), np.concatenate(gradients)

    weights, u, v, losses = model.weights, 0, 0, []
    for step in range(1, 11):
        loss, grad = compute_loss_and_gradient(weights)
        losses.append(loss)
        if optimizer == "Adam":
            u = 0.9 * u + 0.1 * grad
            v = 0.999 * v + 0.001 * grad**2
            update = u / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        else:
            v = 0.95 * v + 0.05 * grad**2
            update = grad * np.sqrt(u + 1e-7) / np.sqrt(v + 1e-7)
            u = 0.95 * u + 0.05 * update**2
        weights = weights - learning_rate * update
    return [*losses, compute_loss_and_gradient(weights)[0]], weights


def test_price_model_beats_least_squares_and_logs_two_runs(
    spark, sample_dir, workspace
):
    result = to_indexed_pandas(
        train_price_model(spark, sample_dir, workspace=workspace)
    )
    assert set(result.split) == {"train", "test"}
    assert_beats_least_squares(
        result, complete_sales(sample_dir, *TRAINING_DAYS), SALE_INPUTS, "eval_result"
    )

    tracker = Tracker(workspace)
    initial_run, warm_start_run = (
        logged_runs(tracker).sort_values("started_at").itertuples()
    )
    experiments = to_indexed_pandas(tracker.read("experiments"))
    assert (
        warm_start_run.init_run_id == initial_run.Index
        and float(warm_start_run.eval_result) == result.eval_result.iloc[0]
    )
    assert int(warm_start_run.rows_left_out) > 0
    assert (
        experiments.experiment_name[warm_start_run.experiment_id].rstrip("/")
        == "/Shared/housing"
    )
    assert (
        len(experiments) == HousingData(spark, sample_dir).table("experiments").count()
    )
    assert [row.features for row in collect_new_models(tracker)] == [
        list(SALE_INPUTS)
    ] * 2
    assert (
        tracker.table("run_predictions").read().count()
        == 2 * (result.split == "test").sum()
    )
    checkpoints = tracker.checkpoints(initial_run.Index).load()
    assert min(checkpoints, key=lambda epoch: epoch.val_loss).number == int(
        initial_run.best_checkpoint
    )


def test_source_model_beats_least_squares(spark, sample_dir, workspace):
    records = read_complete_records(sample_dir)
    result = to_indexed_pandas(
        train_source_model(spark, sample_dir, workspace=workspace)
    )
    assert_beats_least_squares(result, records, HOUSE_COLUMNS, "test_mse")

    train_val_features = records[result.split != "test"][list(HOUSE_COLUMNS)]
    (saved_model,) = collect_new_models(Tracker(workspace))
    assert (result.split == "validation").sum() == math.ceil(
        len(train_val_features) / 5
    )
    assert saved_model.means + saved_model.stds == pytest.approx(
        [*train_val_features.mean(), *train_val_features.std(ddof=0)]
    )


def test_best_checkpoint_is_registered_and_used_for_scoring_with_custom_settings(
    spark, small_dir, workspace
):
    # The high learning rate makes validation loss oscillate, so the last epoch is not the best.
    options = {
        "settings": NetworkSettings(12, 5, 0.1),
        "schedule": Schedule(patience=2),
        "workspace": workspace,
    }
    result = to_indexed_pandas(checkpoint_to_predictions(spark, small_dir, **options))
    tracker = Tracker(workspace)
    assert result.price.equals(
        complete_sales(small_dir, "2021-01-01", "2021-12-31").price
    )
    validation = result[result.split == "validation"]
    run_summary = result.iloc[0]
    assert (
        len(validation) == math.ceil((result.split != "score").sum() / 5)
        and run_summary.best_epoch < run_summary.last_epoch
    )
    assert (
        mse(validation, "last_prediction")
        > mse(validation)
        == pytest.approx(run_summary.best_val_loss, rel=1e-9)
    )

    previous_versions = (
        HousingData(spark, small_dir).registry().versions_of("housing").toPandas()
    )
    assert run_summary.model_version == previous_versions.model_version.max() + 1
    assert tracker.registry().load_stage("housing", "None").model.layers == (
        7,
        12,
        5,
        1,
    )
    gold_predictions = to_indexed_pandas(workspace.table(GOLD, "housing_preds").read())
    assert gold_predictions.predicted_price.equals(
        result.predicted_price[result.split == "score"]
    )


def test_cross_validation_has_balanced_folds_and_beats_least_squares(spark, sample_dir):
    records = read_complete_records(sample_dir)
    result = to_indexed_pandas(
        cross_validate_network(
            spark, sample_dir, folds=3, schedule=Schedule(max_epochs=12)
        )
    )
    folds = result.groupby("fold_no")
    assert (
        result.price.equals(records.price)
        and list(folds.groups) == [1, 2, 3]
        and np.ptp(folds.size()) <= 1
    )
    assert all(
        list(fold.fold_mse.unique()) == [pytest.approx(mse(fold))] for _, fold in folds
    )
    assert list(result.overall_mse.unique()) == [pytest.approx(mse(result))]
    assert mse(result) < linear_mse(records, records, HOUSE_COLUMNS)


def test_cross_validation_has_no_target_leakage(spark, tmp_path):
    def run_cross_validation(prices):
        records = [
            house(None, record_id=record_id, med_inc=record_id % 7, price=price)
            for record_id, price in prices.items()
        ]
        data_dir = write_tables(
            tmp_path / str(sum(prices.values())), housing_raw=records
        )
        return to_indexed_pandas(
            cross_validate_network(
                spark, data_dir, folds=2, schedule=Schedule(max_epochs=1)
            )
        )

    before = run_cross_validation(dict.fromkeys(range(40), 1.0))
    in_first_fold = before.fold_no == 1
    after = run_cross_validation(before.price.mask(in_first_fold, -9.0).to_dict())
    assert list(after.predicted_price == before.predicted_price) == list(in_first_fold)


def test_cross_validation_does_not_rescan_source_per_fold(spark, tmp_path, monkeypatch):
    input_files = []
    original_fit = fitting.fit_new_network

    def record_input_files_and_fit(df, *args):
        input_files.extend(df.inputFiles())
        return original_fit(df, *args)

    monkeypatch.setattr(fitting, "fit_new_network", record_input_files_and_fit)
    data_dir = write_tables(
        tmp_path,
        housing_raw=[
            house(None, record_id=record_id, price=1.0) for record_id in range(9)
        ],
    )
    result = to_indexed_pandas(
        cross_validate_network(
            spark, data_dir, folds=3, schedule=Schedule(max_epochs=1)
        )
    )
    assert result.fold_no.value_counts().to_dict() == {1: 3, 2: 3, 3: 3}
    assert input_files and not any("housing_raw" in file for file in input_files)


def test_tree_baseline_beats_least_squares(spark, sample_dir):
    result = to_indexed_pandas(tree_baseline(spark, sample_dir))
    assert_beats_least_squares(
        result, read_complete_records(sample_dir), HOUSE_COLUMNS, "test_mse"
    )


def test_fit_history_ends_at_early_stopping_epoch(spark, sample_dir):
    sales = complete_sales(sample_dir, *TRAINING_DAYS)
    history = to_indexed_pandas(fit_history(spark, sample_dir))
    losses = list(history.loss)
    assert list(history.index) == list(range(1, len(losses) + 1))
    assert len(losses) == next(
        (epoch for epoch in history.index if has_plateaued(losses[:epoch])), 35
    )
    assert list(history.index[history.is_checkpoint]) == [history.val_loss.idxmin()]
    assert history.val_loss.min() < 0.7 * linear_mse(sales, sales, SALE_INPUTS)
    assert set(zip(history.train_rows, history.validation_rows)) == {
        (len(sales) * 4 // 5, math.ceil(len(sales) / 5))
    }


def test_warm_start_improves_on_production_model(spark, sample_dir, workspace):
    result = to_indexed_pandas(warm_start_fit(spark, sample_dir, workspace=workspace))
    assert result.price.equals(complete_sales(sample_dir, *DECEMBER).price)
    assert mse(result, "prediction_after") < mse(result, "prediction_before")

    production = HousingData(spark, sample_dir).production()
    tracker = Tracker(workspace)
    before = production.model.to_record()
    after = collect_new_models(tracker)[0]
    assert [name for name in before if before[name] != after[name]] == ["weights"]
    assert list(logged_runs(tracker).init_run_id) == [production.run_id]


def test_warm_start_without_new_sales_leaves_predictions_unchanged(spark, tmp_path):
    model_tables = {
        "run_models": [constant_model("run", 3.0)],
        "model_registry": [version(1, "Production", "run")],
    }
    data_dir = write_tables(
        tmp_path,
        house_data=[house(1)],
        house_sells=[make_sale(7, "2021-12-24")],
        **model_tables,
    )
    assert warm_start_fit(spark, data_dir).collect() == [(7, 2.0, 3.0, 3.0)]


def test_each_backtest_month_beats_least_squares(spark, sample_dir, workspace):
    sales = complete_sales(sample_dir, "2021-01-01", "2021-12-31")
    result = to_indexed_pandas(
        monthly_retrain_backtest(spark, sample_dir, workspace=workspace)
    )
    assert result.month.equals(sales.month[sales.month >= 10].astype(int))
    runs = logged_runs(Tracker(workspace)).set_index("trained_before")
    for month, predictions in result.groupby("month"):
        train_sales = sales[
            (sales.month < month) & (sales.recorded_at < pd.Timestamp(2021, month, 1))
        ]
        assert set(predictions.train_rows) == {len(train_sales)}
        assert mse(predictions) < linear_mse(
            train_sales, sales[sales.month == month], SALE_INPUTS
        )
        assert float(runs.eval_result[f"2021-{month}-01"]) == pytest.approx(
            mse(predictions)
        )


def test_backtest_trains_only_on_sales_recorded_before_cutoff(spark, tmp_path):
    recorded_in_october = {"recorded_at": datetime(2021, 10, 1)}
    sales = [
        make_sale(1, "2021-09-30", **recorded_in_october),
        make_sale(2, "2021-10-01", **recorded_in_october),
        make_sale(3, "2021-11-01"),
    ]
    result = to_indexed_pandas(
        monthly_retrain_backtest(
            spark, write_tables(tmp_path, house_data=[house(1)], house_sells=sales)
        )
    )
    assert result.train_rows.to_dict() == {2: 0, 3: 2}
    assert list(result.predicted_price.notna()) == [False, True]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linear_baseline_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train = complete_sales(data_dir, *TRAINING_DAYS)
    holdout = complete_sales(data_dir, *DECEMBER)
    nonconstant_features = [name for name in SALE_INPUTS if train[name].nunique() > 1]
    coefficients = np.linalg.lstsq(
        train[nonconstant_features].assign(intercept=1).to_numpy(float), train.price
    )[0]

    result = to_indexed_pandas(linear_baseline(spark, data_dir))
    expected = dict.fromkeys(SALE_INPUTS, 0) | dict(
        zip([*nonconstant_features, "intercept"], coefficients)
    )
    assert result.coefficient.to_dict() == pytest.approx(expected)
    expected_metrics = [
        len(train),
        linear_mse(train, train, nonconstant_features),
        linear_mse(train, holdout, nonconstant_features),
    ]
    assert list(result.loc["intercept"])[1:] == pytest.approx(expected_metrics)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_optimizers_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model = HousingData(spark, data_dir).production().model
    sales = complete_sales(data_dir, *TRAINING_DAYS)
    fits = (
        optimizer_comparison(spark, data_dir)
        .toPandas()
        .groupby(["optimizer", "learning_rate"])
    )
    assert len(fits) == 6
    for (optimizer, learning_rate), steps in fits:
        losses, _ = reference_gradient_descent(model, sales, optimizer, learning_rate)
        assert dict(zip(steps.step_no, steps.loss)) == pytest.approx(
            dict(enumerate(losses)), rel=1e-8
        )


def test_resumed_training_matches_uninterrupted_training(spark, sample_dir, workspace):
    model = HousingData(spark, sample_dir).production().model
    sales = complete_sales(sample_dir, *TRAINING_DAYS)
    resume_stopped_fit(spark, sample_dir, steps=5, workspace=workspace)
    result = to_indexed_pandas(
        resume_stopped_fit(spark, sample_dir, workspace=workspace)
    )
    assert list(result.start_weight) == list(model.weights)
    assert list(result.final_weight) == pytest.approx(
        reference_gradient_descent(model, sales, "Adam", 0.001)[1], abs=1e-11
    )
    saved_steps_df = (
        Tracker(workspace).table("run_checkpoints").read().select("step_no")
    )
    assert list(to_indexed_pandas(saved_steps_df).index) == list(range(1, 11))


@pytest.mark.usefixtures("as_if_large")
def test_training_on_edge_case_data_scores_every_complete_row(spark, odd_dir):
    result = to_indexed_pandas(
        train_price_model(spark, odd_dir, schedule=Schedule(max_epochs=2))
    )
    assert result.price.equals(complete_sales(odd_dir, *TRAINING_DAYS).price)
    assert np.isfinite(result.predicted_price).all()


@pytest.mark.parametrize(
    "job",
    [
        train_price_model,
        train_source_model,
        fit_history,
        linear_baseline,
        tree_baseline,
    ],
)
def test_training_fails_without_complete_rows(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        housing_raw=[{"record_id": 1}],
        house_sells=[make_sale(1, "2021-02-01")],
    )
    with pytest.raises(TrainingError, match="no complete rows"):
        job(spark, data_dir)


@pytest.mark.parametrize(
    "job", [warm_start_fit, resume_stopped_fit, optimizer_comparison]
)
def test_training_on_sales_rejects_model_with_incompatible_features(
    spark, tmp_path, job
):
    model = constant_model("run", 1.0) | {"features": ["latitude"]}
    with pytest.raises(ModelUnavailableError):
        job(
            spark,
            write_tables(
                tmp_path,
                run_models=[model],
                model_registry=[version(1, "Production", "run")],
            ),
        )
