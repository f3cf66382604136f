"""Training jobs for the price models."""

from __future__ import annotations

from dataclasses import asdict
from fractions import Fraction
from functools import partial, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, element_at, lit

from pricewright.errors import ParameterError, TrainingError
from pricewright.functions.dates import day_literal, start_of_day
from pricewright.learning.checkpoints import TrainingStep
from pricewright.learning.model import Model, null_prediction, predict_by_model_index
from pricewright.learning.training import (
    FitResult,
    NetworkSettings,
    Schedule,
    fine_tune_model,
    fit_network,
    fit_new_network,
)
from pricewright.operators.features import attach_features
from pricewright.operators.splits import TEST, TRAIN, VALIDATION, exact_split
from pricewright.parameters import (
    PRE_SCORING_WINDOW,
    CALENDAR_YEAR,
    DEFAULT_SEED,
    EXPERIMENT,
    LATER_WINDOW,
    SALE_MODEL,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    DateWindow,
)
from pricewright.plans.feature_definitions import SALE_INPUT_LOOKUPS
from pricewright.plans.inputs import HousingData, materialize_examples
from pricewright.plans.priced_rows import (
    LabeledDataset,
    evaluate_and_log_model,
    build_fit_params,
)
from pricewright.plans.scoring import PREDICTIONS_TABLE
from pricewright.session import run_concurrently
from pricewright.sources.schemas import HOUSE_COLUMNS, SALE_INPUTS
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import GOLD, Workspace
from pricewright.tracking.tracker import Run, RunLog, Tracker

BACKTEST_WINDOW = DateWindow.parse("2021-10-01", "2021-12-31")


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = str(TRAINING_WINDOW.start),
    end: str = str(TRAINING_WINDOW.end),
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train the seven-feature network on a window of sales, evaluate it on a 20% test split and log the runs.

    The same network is fitted three times in sequence. The first fit holds out a validation split; the
    other two use all training rows and are logged as runs. The earlier run also stores the first fit's
    checkpoints and records the best one. Returns every complete sale with the final prediction and test MSE.
    """
    window = DateWindow.parse(start, end)
    source = HousingData(spark, data_dir, workspace)
    tracker = source.tracker("experiments")
    store = source.saved_features(tracker.workspace)
    sales = attach_features(
        source.sales(window), store, SALE_INPUT_LOOKUPS, "price", once_per=["sale_id"]
    )
    dataset = LabeledDataset.prepare(
        materialize_examples(sales), "sale_id", SALE_INPUTS, [TEST, VALIDATION], seed
    )

    initial_run = Run(
        tracker.experiment(EXPERIMENT),
        build_fit_params(settings, schedule, window=window),
    )
    with dataset.sharded(schedule.shard_rows) as examples:
        with tracker.running(initial_run) as run_log:
            learner = settings.new_learner(len(SALE_INPUTS), seed)
            fit = fit_network(
                examples,
                learner,
                seed,
                schedule,
                checkpoints=tracker.checkpoints(initial_run.run_id),
            )
            initial_run.params["best_checkpoint"] = fit.best_epoch.number
            fit = fit_network(
                examples,
                fit.learner,
                seed + 1,
                schedule,
                validate=False,
                on_epoch=run_log.add_epoch,
            )
            evaluate_and_log_model(tracker, initial_run, fit.model, dataset)

        final_run = Run(
            initial_run.experiment_id,
            build_fit_params(settings, schedule, window=window),
            init_run_id=initial_run.run_id,
        )
        with tracker.running(final_run) as run_log:
            fit = fit_network(
                examples,
                fit.learner,
                seed + 2,
                schedule,
                validate=False,
                on_epoch=run_log.add_epoch,
            )
            test_mse = evaluate_and_log_model(tracker, final_run, fit.model, dataset)
    return (
        dataset.predicted_by(fit.model)
        .replace(VALIDATION, TRAIN, "split")
        .withColumn("eval_result", lit(test_mse))
    )


def train_source_model(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train the eight-feature network on the source records, with validation, checkpoints and early stopping.

    Returns every complete record with the last epoch's prediction and the test MSE.
    """
    tracker = HousingData(spark, data_dir, workspace).tracker()
    run = Run(tracker.experiment(EXPERIMENT), build_fit_params(settings, schedule))
    dataset = LabeledDataset.of_source_records(
        spark, data_dir, [TEST, VALIDATION], seed
    )
    with dataset.sharded(schedule.shard_rows) as examples, tracker.running(
        run
    ) as run_log:
        learner = settings.new_learner(len(HOUSE_COLUMNS), seed)
        checkpoints = tracker.checkpoints(run.run_id)
        fit = fit_network(
            examples,
            learner,
            seed,
            schedule,
            checkpoints=checkpoints,
            on_epoch=run_log.add_epoch,
        )
        run.params["best_checkpoint"] = fit.best_epoch.number
        test_mse = evaluate_and_log_model(tracker, run, fit.model, dataset)
    return dataset.predicted_by(fit.model).withColumn("test_mse", lit(test_mse))


def cross_validate_network(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return out-of-fold predictions for the source records, with the per-fold and overall MSE.

    Fold sizes differ by at most one record. The networks are trained concurrently, each with a scaler
    fitted only on its own training records.
    """
    if folds < 2:
        raise ParameterError(f"folds must be at least 2, not {folds}")
    records = HousingData(spark, data_dir).table("housing_raw").dropna()
    if len(records.select("record_id").take(folds)) < folds:
        raise TrainingError(
            f"there are no complete rows to train on in some of the {folds} folds"
        )
    # Each fraction applies to the rows not assigned to earlier folds; the last fold gets the remainder.
    fold_fractions = {str(fold): Fraction(1, folds - fold) for fold in range(folds - 1)}
    fold = coalesce(col("split").try_cast("int"), lit(folds - 1))
    # Materialize because each fit reads the records three times and would otherwise recompute the cleaning and split.
    records_with_fold = materialize(
        exact_split(records, "record_id", fold_fractions, seed)
        .withColumn("fold", fold)
        .drop("split")
    )

    def train_fold_model(holdout_fold: int) -> Model:
        train_records = records_with_fold.filter(col("fold") != holdout_fold)
        return fit_new_network(
            train_records,
            "record_id",
            HOUSE_COLUMNS,
            "price",
            seed + holdout_fold,
            settings,
            schedule,
        ).model

    models = run_concurrently(
        spark,
        *(partial(train_fold_model, holdout_fold) for holdout_fold in range(folds)),
    )
    prediction = predict_by_model_index(models, "fold", HOUSE_COLUMNS).alias(
        "predicted_price"
    )
    scored_records = materialize(
        records_with_fold.select(
            "record_id", (col("fold") + 1).alias("fold_no"), "price", prediction
        )
    )
    mse_by_fold = dict(
        scored_records.rollup("fold_no").agg(_mean_squared_error()).collect()
    )
    fold_mse = element_at(
        lit([mse_by_fold[fold_no] for fold_no in range(1, folds + 1)]), col("fold_no")
    )
    return scored_records.withColumns(
        {"fold_mse": fold_mse, "overall_mse": lit(mse_by_fold[None])}
    )


def fit_history(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fit the seven-feature network with early stopping; return each saved epoch and flag the best checkpoint."""
    source = HousingData(spark, data_dir, workspace)
    tracker = source.tracker()
    dataset, run, fit = _fit_with_checkpoints(
        source, tracker, window, seed, settings, schedule
    )
    return (
        tracker.checkpoints(run.run_id)
        .rows()
        .select(
            col("step_no").alias("epoch_no"),
            "loss",
            "val_loss",
            (col("step_no") == fit.best_epoch.number).alias("is_checkpoint"),
            lit(dataset.sizes[TRAIN]).cast("bigint").alias("train_rows"),
            lit(dataset.sizes[VALIDATION]).cast("bigint").alias("validation_rows"),
        )
    )


def checkpoint_to_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    training_window: DateWindow = PRE_SCORING_WINDOW,
    scoring_window: DateWindow = SCORING_WINDOW,
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train the seven-feature network, then register and score with its best checkpoint instead of its final weights.

    Overwrites `ml_gold.housing_preds`. Returns the complete sales of both windows with predictions from
    the registered version and from the last epoch, to show the effect of selecting by validation loss.
    """
    if (
        training_window.start <= scoring_window.end
        and scoring_window.start <= training_window.end
    ):
        raise ParameterError(
            f"the windows {training_window} and {scoring_window} overlap"
        )
    source = HousingData(spark, data_dir, workspace)
    tracker = source.tracker("model_registry")
    dataset, run, fit = _fit_with_checkpoints(
        source, tracker, training_window, seed, settings, schedule
    )
    version = tracker.register(SALE_MODEL, run.run_id)
    registered_model = tracker.registry().load_version(SALE_MODEL, version).model

    predictions_table = (workspace or Workspace.standard(spark)).table(
        GOLD, PREDICTIONS_TABLE
    )
    sales_to_score = source.complete_sales(scoring_window).drop("recorded_at")
    scored_sales = predictions_table.replace(
        sales_to_score.withColumn(
            "predicted_price", registered_model.predict(SALE_INPUTS)
        )
    )
    # Training computes the loss in single precision, so recompute it to match the returned predictions.
    best_val_loss = (
        dataset.predicted_by(registered_model, VALIDATION)
        .agg(_mean_squared_error())
        .first()[0]
    )
    # Prediction columns added in the same projection share a single round trip to the Python workers.
    last_epoch_columns = {"last_prediction": fit.model.predict(SALE_INPUTS)}
    training_sales = dataset.rows.withColumns(
        {"predicted_price": registered_model.predict(SALE_INPUTS), **last_epoch_columns}
    )
    sales = training_sales.unionByName(
        scored_sales.withColumns({"split": lit("score"), **last_epoch_columns}).select(
            training_sales.columns
        )
    )
    return sales.select(
        "sale_id",
        "split",
        "price",
        "predicted_price",
        "last_prediction",
        lit(fit.best_epoch.number).alias("best_epoch"),
        lit(fit.epochs[-1].number).alias("last_epoch"),
        lit(best_val_loss).alias("best_val_loss"),
        lit(version).cast("bigint").alias("model_version"),
    )


def warm_start_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    training_window: DateWindow = LATER_WINDOW,
    scoring_window: DateWindow = SCORING_WINDOW,
    seed: int = DEFAULT_SEED,
    learning_rate: float = NetworkSettings.learning_rate,
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fine-tune the Production model on newer sales, and compare its predictions before and after.

    The fine-tuned model is logged under a new run; the registered model is unchanged.
    """
    source = HousingData(spark, data_dir, workspace)
    production = source.trainable_production()
    tracker = source.tracker()
    params = {
        "window": training_window,
        "optimizer": "Adam",
        "learning_rate": learning_rate,
        **asdict(schedule),
    }
    run = Run(
        tracker.experiment(EXPERIMENT),
        params,
        model=production.model,
        init_run_id=production.run_id,
    )

    sales = materialize_examples(source.complete_sales(training_window))
    with tracker.running(run) as run_log:
        if not sales.isEmpty():
            fit = fine_tune_model(
                run.model,
                sales,
                "sale_id",
                "price",
                seed,
                schedule,
                learning_rate,
                run_log.add_epoch,
            )
            run.model = fit.model
    return source.complete_sales(scoring_window).select(
        "sale_id",
        "price",
        production.model.predict(SALE_INPUTS).alias("prediction_before"),
        run.model.predict(SALE_INPUTS).alias("prediction_after"),
    )


def monthly_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = BACKTEST_WINDOW,
    seed: int = DEFAULT_SEED,
    settings: NetworkSettings = NetworkSettings(),
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Backtest monthly retraining: score each month with a new network trained on the sales available before it.

    A late-arriving sale is only available from its `recorded_at` time. Each month is logged as a run.
    """
    source = HousingData(spark, data_dir, workspace)
    tracker, write_lock = source.tracker(), Lock()
    experiment_id = tracker.experiment(EXPERIMENT)
    sales = materialize(source.complete_sales(CALENDAR_YEAR).drop("house_id"))
    runs = {
        month: Run(
            experiment_id,
            build_fit_params(
                settings, schedule, trained_before=month.start, scored_window=month
            ),
        )
        for month in window.months()
    }

    def backtest_month(month: DateWindow, run: Run, run_log: RunLog) -> DataFrame:
        def log_epoch(epoch: TrainingStep) -> None:
            with write_lock:
                run.add_epoch(epoch)
                run_log.save_if_due()

        training_sales = sales.filter(
            (col("sale_date") < day_literal(month.start))
            & (col("recorded_at") < start_of_day(month.start))
        )
        if train_count := training_sales.count():
            run.model = fit_new_network(
                training_sales,
                "sale_id",
                SALE_INPUTS,
                "price",
                seed,
                settings,
                schedule,
                log_epoch,
            ).model
        scored_sales = sales.filter(month.contains("sale_date")).select(
            "sale_id",
            "month",
            "price",
            lit(train_count).cast("bigint").alias("train_rows"),
            (run.model.predict(SALE_INPUTS) if run.model else null_prediction()).alias(
                "predicted_price"
            ),
        )
        mse = scored_sales.agg(_mean_squared_error()).first()[0]
        with write_lock:
            run.params |= {"train_rows": train_count, "eval_result": mse}
        return scored_sales

    with tracker.running(*runs.values()) as shared_log:
        scored_months = run_concurrently(
            spark,
            *(
                partial(backtest_month, month, run, shared_log)
                for month, run in runs.items()
            ),
        )
    return reduce(DataFrame.unionByName, scored_months)


def _fit_with_checkpoints(
    source: HousingData,
    tracker: Tracker,
    window: DateWindow,
    seed: int,
    settings: NetworkSettings,
    schedule: Schedule,
) -> tuple[LabeledDataset, Run, FitResult]:
    """Fit a network on a window's sales with a 20% validation split; log the best checkpoint as the run's model."""
    sales = materialize_examples(source.complete_sales(window))
    dataset = LabeledDataset.prepare(sales, "sale_id", SALE_INPUTS, [VALIDATION], seed)
    run = Run(
        tracker.experiment(EXPERIMENT),
        build_fit_params(settings, schedule, window=window),
    )
    with dataset.sharded(schedule.shard_rows) as examples, tracker.running(
        run
    ) as run_log:
        learner = settings.new_learner(len(SALE_INPUTS), seed)
        checkpoints = tracker.checkpoints(run.run_id)
        fit = fit_network(
            examples,
            learner,
            seed,
            schedule,
            checkpoints=checkpoints,
            on_epoch=run_log.add_epoch,
        )
        run.model, run.params["best_checkpoint"] = (
            checkpoints.best_model(),
            fit.best_epoch.number,
        )
    return dataset, run, fit


def _mean_squared_error() -> Column:
    return avg((col("predicted_price") - col("price")) ** 2)
