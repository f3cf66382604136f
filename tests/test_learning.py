"""Tests for sharded training, using synthetic data whose label is a known function of the features."""

from __future__ import annotations

from itertools import count
from threading import Event

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import avg, col, var_pop, when

from pricewright.errors import TrainingError
from pricewright.learning import network, shards
from pricewright.learning.baselines import fit_least_squares
from pricewright.learning.search import get_best_trial, run_trials
from pricewright.learning.shards import ShardedExamples, shard_examples
from pricewright.learning.training import (
    NetworkSettings,
    Schedule,
    fit_network,
    fit_training_scaler,
)
from pricewright.operators.splits import TEST, TRAIN, VALIDATION
from pricewright.session import prefetched
from pricewright.tracking.tracker import Tracker
from tests.support import Stop, simulate_restart

INPUTS = ("a", "b", "constant")
DIVERGING_SETTINGS = NetworkSettings(learning_rate=1e30)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(12_000, numPartitions=3).selectExpr(
        "id",
        "pmod(hash(id), 1000) AS a",
        "pmod(hash(id, 1), 1000) / 1e5 AS b",
        "0.1D AS constant",
        "abs(a - 500) / 100 - 200 * b AS label",
        f"CASE id % 6 WHEN 0 THEN '{TEST}' WHEN 1 THEN '{VALIDATION}' ELSE '{TRAIN}' END AS split",
    )


@pytest.fixture(scope="module")
def examples(rows):
    with sharded(rows) as cached_examples:
        yield cached_examples


@pytest.fixture(scope="module")
def unbroken(examples):
    return run_short_fit(examples)


def sharded(rows, shard_rows=2000):
    return shard_examples(
        rows, "id", fit_training_scaler(rows, INPUTS), "label", shard_rows
    )


def run_short_fit(examples, settings=NetworkSettings(learning_rate=0.01), **kwargs):
    return fit_network(
        examples,
        settings.new_learner(len(INPUTS), seed=5),
        5,
        Schedule(max_epochs=4),
        **kwargs,
    )


@pytest.mark.parametrize(
    ("shard_rows", "batch_rows", "updates"),
    [(12_000, 32, 250), (12_000, 8, 1000), (3000, 8, 250)],
)
def test_updates_per_epoch_depend_on_shard_and_batch_size(
    rows, shard_rows, batch_rows, updates
):
    initial_learner = NetworkSettings().new_learner(len(INPUTS), seed=5)
    with sharded(rows.repartition(2), shard_rows) as examples:
        fit = fit_network(
            examples, initial_learner, 5, Schedule(max_epochs=1, batch_rows=batch_rows)
        )
    assert (
        examples.shards == 12_000 / shard_rows
        and fit.learner.updates == pytest.approx(updates, abs=1)
    )


def test_look_ahead_does_not_change_fit(examples, unbroken):
    reported_epochs = []
    fit = run_short_fit(examples, look_ahead=False, on_epoch=reported_epochs.append)
    assert np.array_equal(fit.model.weights, unbroken.model.weights)
    assert [epoch.loss for epoch in reported_epochs] == [
        epoch.loss for epoch in unbroken.epochs
    ]


@pytest.mark.parametrize("look_ahead", [False, True])
def test_each_example_is_evaluated_once_per_epoch(
    spark, examples, monkeypatch, look_ahead
):
    evaluated_count = spark.sparkContext.accumulator(0)
    original_squared_error = network.squared_error

    def squared_error_spy(layers, weights, batch):
        evaluated_count.add(len(batch))
        return original_squared_error(layers, weights, batch)

    monkeypatch.setattr(network, "squared_error", squared_error_spy)
    fit = run_short_fit(examples, look_ahead=look_ahead)
    assert evaluated_count.value == len(fit.epochs) * 10_000


def test_model_learns_label_and_reported_losses_match_prediction_mse(
    rows, examples, unbroken
):
    scored_df = rows.withColumn("error", unbroken.model.predict(INPUTS) - col("label"))
    mse_by_split = dict(
        scored_df.groupBy("split").agg(avg(col("error") ** 2)).collect()
    )
    last_epoch = unbroken.epochs[-1]
    assert examples.shards > 1
    assert mse_by_split[TEST] < 0.01 * rows.agg(var_pop("label")).first()[0]
    assert (last_epoch.loss, last_epoch.val_loss) == pytest.approx(
        (mse_by_split[TRAIN], mse_by_split[VALIDATION]), rel=1e-3
    )


def test_model_is_independent_of_partitioning_and_holdout_labels(rows, unbroken):
    masked_df = rows.repartition(7).withColumn(
        "label", when(col("split") == TRAIN, col("label")).otherwise(1e6)
    )
    with sharded(masked_df) as examples:
        assert np.array_equal(
            run_short_fit(examples).model.weights, unbroken.model.weights
        )
    assert not examples.blocks.is_cached


def test_task_retries_and_cache_eviction_do_not_change_model(
    rows, unbroken, monkeypatch
):
    original_sum = ShardedExamples.sum

    def flaky_sum(examples, shard_fn):
        def fail_first_attempt(shard_id, shard):
            if shard_id == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            return shard_fn(shard_id, shard)

        examples.blocks.unpersist(blocking=True)
        return original_sum(examples, fail_first_attempt)

    monkeypatch.setattr(ShardedExamples, "sum", flaky_sum)
    with sharded(rows.coalesce(2)) as examples:
        assert np.array_equal(
            run_short_fit(examples).model.weights, unbroken.model.weights
        )


def test_cache_is_read_without_reconversion_and_unpersisted_on_exit(rows, monkeypatch):
    with sharded(rows) as examples:
        monkeypatch.setattr(
            type(rows),
            "mapInArrow",
            lambda *_: pytest.fail("the examples are converted again"),
        )
        assert list(examples.sum(lambda _, shard: list(map(len, shard.values())))) == [
            8000,
            2000,
            2000,
        ]
        assert examples.cached.is_cached
    assert not examples.cached.is_cached


def test_repacking_uncached_examples_does_not_change_model(rows, unbroken):
    with sharded(rows.coalesce(2)) as examples:
        examples.cached.count()
        examples.cached.unpersist(blocking=True)
        assert np.array_equal(
            run_short_fit(examples).model.weights, unbroken.model.weights
        )


def test_shards_are_balanced_across_tasks_to_avoid_idle_cores(spark, rows, monkeypatch):
    def fit_with_cores(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with sharded(rows, shard_rows=1000) as examples:
            return examples.blocks.rdd.getNumPartitions(), list(
                run_short_fit(examples).model.weights
            )

    monkeypatch.setattr(shards, "FAN_IN", 4)
    num_tasks, weights = fit_with_cores(cores=3)
    assert num_tasks == 3 and fit_with_cores(cores=2) == (4, weights)


@pytest.mark.parametrize(
    ("shard_count", "cores", "per_task"), [(641, 8, 27), (641, 12, 27), (720, 8, 32)]
)
def test_shards_per_task_is_reduced_to_balance_core_load(
    spark, rows, monkeypatch, shard_count, cores, per_task
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    split_sizes = {TRAIN: shard_count * 25_000}
    with shard_examples(
        rows, "id", fit_training_scaler(rows, INPUTS), "label", 25_000, split_sizes
    ) as examples:
        assert examples.shards_per_task == per_task
        assert list(examples.sum(lambda _, shard: list(map(len, shard.values())))) == [
            8000,
            2000,
            2000,
        ]


def test_epoch_callback_does_not_block_training(examples, unbroken, monkeypatch):
    pass_counter = count(1)
    third_pass_started = Event()
    original_sum = ShardedExamples.sum
    wait_results = []

    def sum_spy(examples, shard_fn):
        if next(pass_counter) == 3:
            third_pass_started.set()
        return original_sum(examples, shard_fn)

    monkeypatch.setattr(ShardedExamples, "sum", sum_spy)
    fit = run_short_fit(
        examples,
        on_epoch=lambda epoch: wait_results.append(
            (epoch.number, third_pass_started.wait(20))
        ),
    )
    assert wait_results == [(1, True), (2, True), (3, True), (4, True)]
    assert np.array_equal(fit.model.weights, unbroken.model.weights)


@pytest.mark.parametrize("most", [0, 3])
def test_prefetching_is_bounded_and_stops_on_context_exit(spark, most):
    counter = count()
    with pytest.raises(Stop), prefetched(spark, counter, most) as prefetch_iter:
        assert [next(prefetch_iter), next(prefetch_iter)] == [0, 1]
        raise Stop
    assert 2 <= next(counter) <= 2 + most


def test_tree_aggregation_sums_all_shards(examples, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 2)
    total = examples.sum(
        lambda shard_id, shard: [2**shard_id, len(shard["train"]), len(shard["test"])]
    )
    assert list(total) == [2**examples.shards - 1, 8_000, 2_000]


def test_grouping_small_shards_into_tasks_does_not_change_fit(spark, rows, monkeypatch):
    def count_tasks_and_fit():
        with sharded(rows.repartition(4), shard_rows=1100) as examples:
            fit = run_short_fit(examples)
            losses = [(epoch.loss, epoch.val_loss) for epoch in fit.epochs]
            return examples.blocks.rdd.getNumPartitions(), (
                losses,
                list(fit.model.weights),
            )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(shards, "FAN_IN", 4)
    num_tasks, baseline_fit = count_tasks_and_fit()
    assert num_tasks == 3
    for task_rows, num_tasks in [(3300, 4), (1000, 11)]:
        monkeypatch.setattr(shards, "TASK_ROWS", task_rows)
        assert count_tasks_and_fit() == (num_tasks, baseline_fit)


@pytest.mark.parametrize(("block_rows", "blocks"), [(12_000, 9), (2000, 12)])
def test_examples_are_packed_into_few_blocks_in_key_order(
    rows, configure, monkeypatch, block_rows, blocks
):
    def count_increasing_labels(_shard_id, shard):
        return [
            np.sum(np.diff(split_examples[:, -1], prepend=-1) > 0)
            for split_examples in shard.values()
        ]

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(type(rows.sparkSession.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(shards, "BLOCK_ROWS", block_rows)
    with sharded(
        rows.repartition(5).withColumn("label", col("id")), shard_rows=4000
    ) as examples:
        assert examples.blocks.count() == blocks
        assert list(examples.sum(count_increasing_labels)) == [8000, 2000, 2000]


def test_interrupted_fit_resumes_from_checkpoints(
    examples, unbroken, workspace, monkeypatch
):
    calls, original_sum = [], ShardedExamples.sum

    def interrupt_fourth_pass(examples, shard_fn):
        calls.append(shard_fn)
        if len(calls) == 4:
            raise Stop
        return original_sum(examples, shard_fn)

    monkeypatch.setattr(ShardedExamples, "sum", interrupt_fourth_pass)
    with pytest.raises(Stop):
        run_short_fit(examples, checkpoints=Tracker(workspace).checkpoints("fit"))
    checkpoints = Tracker(simulate_restart(workspace)).checkpoints("fit")
    assert [step.number for step in checkpoints.load()] == [1, 2]

    resumed_fit = run_short_fit(examples, checkpoints=checkpoints)
    assert np.array_equal(resumed_fit.model.weights, unbroken.model.weights)
    assert np.array_equal(
        checkpoints.best_model().weights, unbroken.best_epoch.learner.weights
    )
    assert checkpoints.rows().count() == 4


def test_diverging_fit_raises_training_error(examples):
    with pytest.raises(TrainingError, match="diverged"):
        run_short_fit(examples, DIVERGING_SETTINGS)


def test_diverging_trial_does_not_affect_other_trials(examples):
    failed_trial, successful_trial = run_trials(
        examples, {1: DIVERGING_SETTINGS, 2: NetworkSettings()}, seed=5
    )
    (standalone_trial,) = run_trials(examples, {2: NetworkSettings()}, seed=5)
    assert (failed_trial.status, failed_trial.loss) == ("fail", None)
    assert (successful_trial.status, successful_trial.loss) == (
        "ok",
        standalone_trial.loss,
    )
    assert get_best_trial([failed_trial, successful_trial]) is successful_trial


def test_least_squares_splits_weight_across_collinear_features(rows):
    collinear_df = rows.withColumns(
        {"twice_a": 2 * col("a"), "label": 4 * col("a") - 300 * col("b") + 7}
    )
    model = fit_least_squares(collinear_df, [*INPUTS, "twice_a"], "label")
    assert model.coefficients == pytest.approx(
        {"a": 2, "twice_a": 1, "b": -300, "constant": 0}
    )
    assert model.intercept == pytest.approx(7)
