"""Hyperparameter tuning for the eight-feature network, and refitting with the best hyperparameters."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from pricewright.errors import TrainingError
from pricewright.learning.checkpoints import TrainingStep
from pricewright.learning.search import (
    SETTINGS_SCHEMA,
    NUM_TRIALS,
    Trial,
    get_best_trial,
    sample_settings,
    propose_settings,
    run_trials,
)
from pricewright.learning.shards import ShardedExamples
from pricewright.learning.training import NetworkSettings, Schedule, fit_network
from pricewright.operators.splits import TEST, TRAIN, VALIDATION
from pricewright.parameters import (
    DEFAULT_SEED,
    EXPERIMENT,
    TUNED_MODEL,
    require_positive,
)
from pricewright.plans.inputs import HousingData
from pricewright.plans.priced_rows import (
    LabeledDataset,
    evaluate_and_log_model,
    build_fit_params,
)
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import HOUSE_COLUMNS
from pricewright.sources.workspace import Workspace
from pricewright.tracking.logs import FAILED, FINISHED, SETTINGS, parse_trials
from pricewright.tracking.tracker import Run, Tracker

_TRIAL_SCHEMA = f"trial_no int, {SETTINGS_SCHEMA}, trial_status string, test_loss double, is_best boolean"
_RESUMED_SCHEMA = f"trial_no int, parent_run_id string, logged_run_id string, logged_loss double, {SETTINGS_SCHEMA}, new_loss double"


@dataclass(frozen=True)
class LoggedSearch:
    """Runs trials and logs them during training, so an interruption loses at most the current wave of trials."""

    tracker: Tracker
    examples: ShardedExamples
    seed: int
    batch_rows: int
    objective: str = TEST

    def in_waves(self, trials: int, parallelism: int) -> tuple[Run, list[Trial]]:
        """Run a full search under one parent run. The first wave is random; later waves use all earlier results."""
        params = {
            "max_evals": trials,
            "parallelism": parallelism,
            "objective": self.objective,
            "seed": self.seed,
        }
        search_run = Run(self.tracker.experiment(EXPERIMENT), params)
        results = []
        with self.tracker.running(search_run):
            for trial_nos in batched(range(1, trials + 1), parallelism):
                results += self.wave(
                    propose_settings(self.seed, trial_nos, results),
                    search_run.experiment_id,
                    search_run.run_id,
                )
        return search_run, results

    def wave(
        self,
        settings: Mapping[int, NetworkSettings],
        experiment_id: int,
        parent_run_id: str,
    ) -> list[Trial]:
        runs = {
            trial_no: Run(
                experiment_id,
                {"trial_no": trial_no, **asdict(trial_settings)},
                parent_run_id=parent_run_id,
            )
            for trial_no, trial_settings in settings.items()
        }
        with self.tracker.running(*runs.values()) as run_log:

            def log_epochs(epochs: Mapping[int, TrainingStep]) -> None:
                for trial_no, epoch in epochs.items():
                    runs[trial_no].add_epoch(epoch)
                run_log.save_if_due()

            results = run_trials(
                self.examples,
                settings,
                self.seed,
                self.objective,
                self.batch_rows,
                log_epochs,
            )
            for trial in results:
                runs[trial.number].params["eval_result"] = trial.loss
                runs[trial.number].status = FAILED if trial.loss is None else FINISHED
        return results


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = NUM_TRIALS,
    seed: int = DEFAULT_SEED,
    batch_rows: int = Schedule.batch_rows,
    shard_rows: int = Schedule.shard_rows,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run a random search on the source records. Return each trial's test loss and flag the best trial."""
    require_positive(trials=trials, batch_rows=batch_rows, shard_rows=shard_rows)
    tracker = HousingData(spark, data_dir, workspace).tracker()
    dataset = LabeledDataset.of_source_records(
        spark, data_dir, [TEST, VALIDATION], seed
    )
    with dataset.sharded(shard_rows, with_test=True) as examples:
        _, results = LoggedSearch(tracker, examples, seed, batch_rows).in_waves(
            trials, parallelism=trials
        )

    best_trial = get_best_trial(results)
    rows = (
        _trial_record(trial, best_trial) | {"test_rows": examples.counts[TEST]}
        for trial in results
    )
    return create_dataframe(spark, rows, f"{_TRIAL_SCHEMA}, test_rows bigint")


def adaptive_search(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = NUM_TRIALS,
    parallelism: int = 10,
    seed: int = DEFAULT_SEED,
    batch_rows: int = Schedule.batch_rows,
    shard_rows: int = Schedule.shard_rows,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Search hyperparameters in waves of `parallelism` trials, proposing each wave from all earlier losses.

    Smaller waves make the search more adaptive, while larger ones need fewer passes over the data.
    Returns each trial with its `wave_no` and the lowest test loss so far.
    """
    require_positive(
        trials=trials,
        parallelism=parallelism,
        batch_rows=batch_rows,
        shard_rows=shard_rows,
    )
    tracker = HousingData(spark, data_dir, workspace).tracker()
    dataset = LabeledDataset.of_source_records(
        spark, data_dir, [TEST, VALIDATION], seed
    )
    with dataset.sharded(shard_rows, with_test=True) as examples:
        _, results = LoggedSearch(tracker, examples, seed, batch_rows).in_waves(
            trials, parallelism
        )

    best_trial, rows = get_best_trial(results), []
    for trial in results:
        best_so_far = get_best_trial(results[: trial.number])
        progress = {
            "wave_no": math.ceil(trial.number / parallelism),
            "best_so_far": best_so_far.loss if best_so_far else None,
        }
        rows.append(_trial_record(trial, best_trial) | progress)
    return create_dataframe(
        spark, rows, f"{_TRIAL_SCHEMA}, wave_no int, best_so_far double"
    )


def tune_register_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = NUM_TRIALS,
    parallelism: int = NUM_TRIALS,
    objective: str = TEST,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Tune hyperparameters, refit the best trial, register a new model version, then load it and predict.

    If `parallelism` is less than `trials`, the search runs in waves, as in `adaptive_search`.
    Selecting the best trial on the test split makes the refit's test error slightly optimistic;
    `objective="validation"` holds out the test split until the final evaluation.
    """
    require_positive(trials=trials, parallelism=parallelism)
    tracker = HousingData(spark, data_dir, workspace).tracker("model_registry")
    dataset = LabeledDataset.of_source_records(
        spark, data_dir, [TEST, VALIDATION], seed
    )
    with dataset.sharded(schedule.shard_rows, with_test=True) as examples:
        tuner = LoggedSearch(tracker, examples, seed, schedule.batch_rows, objective)
        search_run, results = tuner.in_waves(trials, parallelism)
        best_trial = get_best_trial(results)
        if best_trial is None:
            raise TrainingError("every trial diverged")
        refit_run = Run(search_run.experiment_id, {"search_run_id": search_run.run_id})
        _refit(
            tracker, refit_run, dataset, examples, best_trial.settings, seed, schedule
        )

    version = tracker.register(TUNED_MODEL, refit_run.run_id)
    model = tracker.registry().load_version(TUNED_MODEL, version).model
    predictions = dataset.predicted_by(model).replace(VALIDATION, TRAIN, "split")
    return _with_settings(predictions, best_trial.settings).withColumn(
        "model_version", lit(version).cast("bigint")
    )


def refit_best_logged_trial(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = Schedule(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Train a final model on the source records with the best valid hyperparameters across all logged searches."""
    source = HousingData(spark, data_dir, workspace)
    valid_trials = source.trials().dropna(subset=[*SETTINGS, "test_loss"])
    best_trial = valid_trials.orderBy("test_loss", "run_id").first()
    if best_trial is None:
        raise TrainingError(
            "no logged trial has finished with valid settings and a result"
        )
    settings = NetworkSettings(**{name: best_trial[name] for name in SETTINGS})

    tracker = source.tracker()
    refit_run = Run(tracker.experiment(EXPERIMENT), {"trial_run_id": best_trial.run_id})
    dataset = LabeledDataset.of_source_records(spark, data_dir, [TEST], seed)
    with dataset.sharded(schedule.shard_rows) as examples:
        _refit(tracker, refit_run, dataset, examples, settings, seed, schedule)
    return _with_settings(
        dataset.predicted_by(refit_run.model).withColumn(
            "trial_run_id", lit(best_trial.run_id)
        ),
        settings,
    )


def resume_search(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = NUM_TRIALS,
    seed: int = DEFAULT_SEED,
    batch_rows: int = Schedule.batch_rows,
    shard_rows: int = Schedule.shard_rows,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Resume the latest search with fewer than `trials` valid trials, reusing those and running only the rest.

    Operates on saved copies of the run tables and logs the new trials under the same parent run.
    """
    require_positive(trials=trials, batch_rows=batch_rows, shard_rows=shard_rows)
    tracker = HousingData(spark, data_dir, workspace).tracker("runs", "run_params")
    logged_trials = parse_trials(tracker.read("runs"), tracker.read("run_params"))
    search = _latest_unfinished_search(logged_trials, trials)
    if search is None:
        return create_dataframe(spark, [], _RESUMED_SCHEMA)

    valid_trials = logged_trials.filter(
        (col("parent_run_id") == search.parent_run_id) & isnotnull("test_loss")
    )
    reused_trials = valid_trials.orderBy("started_at", "run_id").take(trials)
    pending_settings = sample_settings(seed, range(len(reused_trials) + 1, trials + 1))
    dataset = LabeledDataset.of_source_records(
        spark, data_dir, [TEST, VALIDATION], seed
    )
    with dataset.sharded(shard_rows, with_test=True) as examples:
        tuner = LoggedSearch(tracker, examples, seed, batch_rows)
        new_trials = tuner.wave(
            pending_settings, search.experiment_id, search.parent_run_id
        )

    rows = [
        {"logged_run_id": trial.run_id, "logged_loss": trial.test_loss}
        for trial in reused_trials
    ]
    rows += [{**asdict(trial.settings), "new_loss": trial.loss} for trial in new_trials]
    records = (
        row | {"trial_no": i, "parent_run_id": search.parent_run_id}
        for i, row in enumerate(rows, start=1)
    )
    return create_dataframe(spark, records, _RESUMED_SCHEMA)


def _latest_unfinished_search(logged_trials: DataFrame, trials: int) -> Row | None:
    searches = logged_trials.groupBy("parent_run_id").agg(
        count("test_loss").alias("usable"),
        F.max("started_at").alias("last_start"),
        F.min("experiment_id").alias("experiment_id"),
    )
    return (
        searches.filter(col("usable") < trials)
        .orderBy(desc("last_start"), "parent_run_id")
        .first()
    )


def _refit(
    tracker: Tracker,
    run: Run,
    dataset: LabeledDataset,
    examples: ShardedExamples,
    settings: NetworkSettings,
    seed: int,
    schedule: Schedule,
) -> None:
    """Fit a new network on all non-test rows and log it under `run`."""
    run.params |= build_fit_params(settings, schedule)
    with tracker.running(run) as run_log:
        learner = settings.new_learner(len(HOUSE_COLUMNS), seed)
        fit = fit_network(
            examples,
            learner,
            seed,
            schedule,
            validate=False,
            on_epoch=run_log.add_epoch,
        )
        evaluate_and_log_model(tracker, run, fit.model, dataset)


def _trial_record(trial: Trial, best_trial: Trial | None) -> dict:
    outcome = {
        "trial_status": trial.status,
        "test_loss": trial.loss,
        "is_best": trial is best_trial,
    }
    return {"trial_no": trial.number, **asdict(trial.settings), **outcome}


def _with_settings(rows: DataFrame, settings: NetworkSettings) -> DataFrame:
    return rows.withColumns(
        {name: lit(value) for name, value in asdict(settings).items()}
    )
