"""Tests that training jobs pack many shards into few Spark tasks without dropping examples."""

from __future__ import annotations

import math
import re
from threading import Event

import pytest

from pricewright.learning import checkpoints, network
from pricewright.learning.shards import ShardedExamples
from pricewright.learning.training import Schedule
from pricewright.operators import splits
from pricewright.plans import fitting, tuning
from pricewright.plans.priced_rows import LabeledDataset
from tests.support import to_indexed_pandas, house, make_sale, write_tables

SMALL_SHARDS = Schedule(max_epochs=1, shard_rows=10)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hundred"),
        house_data=[house(key, med_inc=key) for key in range(5)],
        house_sells=[
            make_sale(key, "2021-03-01", house_id=key % 5, price=1.0 + key % 5)
            for key in range(100)
        ],
        housing_raw=[
            house(None, record_id=key, med_inc=key % 5, price=1.0 + key % 5)
            for key in range(100)
        ],
    )


@pytest.fixture
def passes(spark, monkeypatch):
    """Record (shard, task, example) counts for each distinct dataset aggregated, with default parallelism of 2."""
    stats_by_dataset = {}
    original_sum = ShardedExamples.sum

    def spy_sum(examples, shard_fn):
        if examples.blocks not in stats_by_dataset:
            (count,) = original_sum(
                examples, lambda _, shard: [sum(map(len, shard.values()))]
            )
            stats_by_dataset[examples.blocks] = (
                examples.shards,
                examples.blocks.rdd.getNumPartitions(),
                count,
            )
        return original_sum(examples, shard_fn)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(ShardedExamples, "sum", spy_sum)
    return stats_by_dataset.values()


def test_consecutive_fits_reuse_sharded_dataset(spark, data_dir, passes):
    result = to_indexed_pandas(
        fitting.train_price_model(spark, data_dir, schedule=SMALL_SHARDS)
    )
    assert list(passes) == [(8, 2, 80)] and result.predicted_price.count() == 100


def test_checkpoint_training_caps_tasks_at_default_parallelism(
    spark, data_dir, workspace, passes
):
    result = to_indexed_pandas(
        fitting.checkpoint_to_predictions(
            spark, data_dir, schedule=SMALL_SHARDS, workspace=workspace
        )
    )
    assert (
        list(passes) == [(10, 2, 100)]
        and (result.predicted_price == result.last_prediction).sum() == 100
    )


def test_checkpoint_is_evaluated_on_validation_split_only(
    spark, data_dir, workspace, monkeypatch
):
    prediction_count = spark.sparkContext.accumulator(0)
    original_predict = network.predict

    def spy_predict(layers, weights, inputs):
        prediction_count.add(inputs.shape[1])
        return original_predict(layers, weights, inputs)

    monkeypatch.setattr(network, "predict", spy_predict)
    fitting.checkpoint_to_predictions(
        spark, data_dir, schedule=SMALL_SHARDS, workspace=workspace
    )
    assert prediction_count.value == 20


def test_search_and_refit_reuse_sharded_dataset(spark, data_dir, passes):
    result = to_indexed_pandas(
        tuning.tune_register_predict(spark, data_dir, trials=3, schedule=SMALL_SHARDS)
    )
    assert list(passes) == [(10, 2, 100)] and result.predicted_price.count() == 100


def test_fit_history_is_independent_of_parallelism(
    spark, data_dir, passes, monkeypatch
):
    two_core_history = to_indexed_pandas(
        fitting.fit_history(spark, data_dir, schedule=SMALL_SHARDS)
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 10)
    assert to_indexed_pandas(
        fitting.fit_history(spark, data_dir, schedule=SMALL_SHARDS)
    ).equals(two_core_history)
    assert list(passes) == [(10, 2, 100), (10, 10, 100)]


def test_checkpoint_writes_do_not_block_training(spark, data_dir, monkeypatch):
    sum_calls = []
    third_pass_started = Event()
    wait_results = []
    original_sum = ShardedExamples.sum
    original_save = checkpoints.CheckpointStore.save

    def spy_sum(examples, shard_fn):
        sum_calls.append(shard_fn)
        if len(sum_calls) == 3:
            third_pass_started.set()
        return original_sum(examples, shard_fn)

    def blocking_save(store, steps, scaler):
        wait_results.append(third_pass_started.wait(20))
        original_save(store, steps, scaler)

    monkeypatch.setattr(ShardedExamples, "sum", spy_sum)
    monkeypatch.setattr(checkpoints.CheckpointStore, "save", blocking_save)
    monkeypatch.setattr(checkpoints, "SECONDS_BETWEEN_WRITES", 0)
    history = fitting.fit_history(spark, data_dir, schedule=Schedule(max_epochs=3))
    assert wait_results == [True] * 3 and sorted(
        row.epoch_no for row in history.collect()
    ) == [1, 2, 3]


def test_splitting_complete_sales_scans_only_id_column(
    spark, data_dir, monkeypatch, capsys
):
    original_histogram = splits._histogram

    def histogram_with_explain(draws, hidden_bits):
        draws.explain("formatted")
        return original_histogram(draws, hidden_bits)

    monkeypatch.setattr(splits, "_histogram", histogram_with_explain)
    (epoch,) = fitting.fit_history(spark, data_dir, schedule=SMALL_SHARDS).collect()
    assert (epoch.train_rows, epoch.validation_rows) == (80, 20)
    assert set(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)) == {
        "struct<sale_id:bigint>"
    }


@pytest.mark.parametrize(
    "faulty", [(None, 1.0, 1.0), (9, math.nan, 1.0), (9, 1.0, None)], ids=str
)
def test_prepare_drops_single_invalid_row(spark, faulty):
    df = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 2.0, 2.0), faulty], "id bigint, size double, price double"
    )
    dataset = LabeledDataset.prepare(df, "id", ["size"], [splits.VALIDATION], seed=1)
    assert sorted(row.id for row in dataset.rows.collect()) == [1, 2]
