"""Tests comparing the general-purpose operators with reference implementations on skewed data."""

from __future__ import annotations

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    median,
    row_number,
    spark_partition_id,
)

from pricewright.errors import ParameterError
from pricewright.operators import joins, splits
from pricewright.operators.chains import trace_to_roots
from pricewright.operators.joins import build_hot_key_filter, join_skewed
from pricewright.operators.ordering import (
    top_n_per_group,
    add_row_numbers,
    add_running_minimum,
)
from pricewright.operators.quantiles import approximate_percentiles, exact_medians
from pricewright.operators.scaling import Scaler
from pricewright.operators.splits import TEST, TRAIN, VALIDATION, exact_split
from pricewright.sources.records import create_dataframe
from pricewright.sources.scratch import materialize
from tests.support import assert_same_rows, to_indexed_pandas, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 24_000


@pytest.fixture
def facts(spark):
    """Return a fact table where a third of the keys are 0 and a sixth are null. Values include duplicates and nulls."""
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 997 END AS key",
        "CASE WHEN id % 11 > 0 THEN double(pmod(hash(id), 500)) END AS value",
    )


@pytest.fixture
def dimension(spark):
    """Return a dimension table that omits some fact keys and has two rows for the hot key."""
    return spark.range(-1, 900).selectExpr(
        "int(greatest(id, 0)) AS key", "id AS attribute"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    joined_df = join_skewed(facts, dimension, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, facts.join(dimension, "key", how).toArrow())


def test_salted_join_balances_partitions(facts, dimension):
    joined_df = join_skewed(
        facts, dimension.where("attribute >= 0"), ["key"], spread_by=["id"]
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 1.5 * ROW_COUNT / 8


def test_small_dimension_is_broadcast_without_salting(facts, dimension, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    plan = get_executed_plan(join_skewed(facts, dimension, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("how", ["left", "anti"])
def test_small_batch_prunes_dimension_with_broadcast_semi_join(
    facts, dimension, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "5k")
    batch_df = materialize(facts.where("id % 1000 < 3").coalesce(1))
    joined_df = join_skewed(batch_df, dimension, ["key"], how)
    assert re.search("BroadcastHashJoin .* LeftSemi", get_executed_plan(joined_df))
    assert_same_rows(joined_df, batch_df.join(dimension, "key", how).toArrow())


def test_skewed_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError):
        join_skewed(facts, dimension, ["key"], "full")


def test_hot_key_filter_matches_hot_keys_or_all_rows_above_limit(facts, monkeypatch):
    assert {
        row.key for row in facts.where(build_hot_key_filter(facts, "key")).collect()
    } == {0, None}
    assert build_hot_key_filter(facts, "id") is None
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert facts.where(build_hot_key_filter(facts, "key")).count() == ROW_COUNT


def test_row_numbers_are_consecutive(facts):
    numbered_pdf = to_indexed_pandas(
        add_row_numbers(facts, [desc("id")], "number", start=5)
    )
    assert list(numbered_pdf.number) == list(range(ROW_COUNT + 4, 4, -1))


@pytest.mark.parametrize("slice_width", [None, 1000], ids=["ranges", "given slices"])
def test_sliced_running_minimum_matches_window_function(facts, slice_width):
    df = facts.dropna(subset="key")
    value_col = col("value")
    window = Window.partitionBy("key").orderBy("id")
    previous_min = F.min(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "position": row_number().over(window),
            "lowest_so_far": F.min(value_col).over(window),
            "improves": ~F.min(value_col).over(window).eqNullSafe(previous_min),
        }
    )
    slice_id = slice_width and floor(col("id") / slice_width)
    assert_same_rows(
        add_running_minimum(df, ["key"], ["id"], value_col, slice_id),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize(
    ("slice_width", "gathered"), [(None, False), (1000, False), (None, True)]
)
def test_rows_since_last_improvement_are_counted_across_slices(
    facts, slice_width, gathered
):
    df = facts.dropna(subset="key").withColumn(
        "value", col("value") - floor(col("id") / 2500)
    )
    min_by_key, wait_counts, expected = {}, {}, []
    for row in sorted(df.collect(), key=lambda row: row.id):
        if row.value is not None and row.value < min_by_key.get(row.key, math.inf):
            min_by_key[row.key], wait_counts[row.key] = row.value, 0
        else:
            wait_counts[row.key] = wait_counts.get(row.key, 0) + 1
        expected.append(
            {
                "id": row.id,
                "lowest_so_far": min_by_key.get(row.key),
                "waited": wait_counts[row.key],
            }
        )
    slice_id = slice_width and floor(col("id") / slice_width)
    result_df = add_running_minimum(
        df, ["key"], ["id"], col("value"), slice_id, gathered=gathered, count_waits=True
    )
    assert_same_rows(
        result_df.select("id", "lowest_so_far", "waited"),
        pa.Table.from_pylist(expected),
    )


def test_top_n_per_group_matches_ranking_of_deduplicated_rows(facts, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    df = facts.dropna().withColumn("key", col("key") % 7)
    ranked_df = df.withColumn(
        "place",
        row_number().over(Window.partitionBy("key").orderBy(desc("value"), "id")),
    )
    duplicated_df = df.union(
        df.withColumn("copy", explode(lit([1, 2, 3]))).drop("copy")
    )
    assert_same_rows(
        top_n_per_group(duplicated_df, "key", "value", "id", 20),
        ranked_df.where("place <= 20").toArrow(),
    )


def test_medians_are_exact(facts):
    df = facts.dropna(subset="key")
    expected_df = df.dropna().groupBy("key").agg(median("value").alias("median"))
    assert_same_rows(exact_medians(df, ["key"], "value", "id"), expected_df.toArrow())


def test_approximate_percentiles_are_within_rank_tolerance(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=3).union(
        spark.range(300_000, 300_300, numPartitions=20)
    )
    df = skewed_df.select(lit("all").alias("group"), (col("id") ** 3).alias("value"))
    for row in approximate_percentiles(df, "group", "value", [1, 50, 99]).collect():
        assert row.value_count == 300_300
        assert math.cbrt(row.quantile) / 300_300 == pytest.approx(
            row.percentile / 100, abs=0.001
        )


def test_trace_to_roots_matches_sequential_traversal(spark):
    rng = Random(3)
    parents = {
        node: rng.choice([None, -1, 0, 0, *rng.sample(range(300), 6)])
        for node in range(300)
    }
    parents |= {0: None, 1: 1, 2: 3, 3: 2} | {
        node: node - 1 for node in range(200, 270)
    }

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return dict.fromkeys(["root", "depth", "total_weight", "broken"])
            path.append(parents[path[-1]])
        return {
            "root": path[-1],
            "depth": len(path) - 1,
            "total_weight": sum(path),
            "broken": parents[path[-1]] == -1,
        }

    nodes = (
        {"node": node, "link": parent, "weight": node}
        for node, parent in parents.items()
    )
    traced_df = trace_to_roots(
        create_dataframe(spark, nodes, "node int, link int, weight bigint")
    )
    assert_same_rows(
        traced_df,
        pa.Table.from_pylist(
            [{"node": node, "weight": node, **walk_to_root(node)} for node in parents]
        ),
    )


@pytest.mark.parametrize(
    ("total", "sizes"),
    [
        (0, {}),
        (1, {TEST: 1}),
        (15, {TEST: 3, VALIDATION: 3, TRAIN: 9}),
        (20_640, {TEST: 4_128, VALIDATION: 3_303, TRAIN: 13_209}),
    ],
)
def test_holdout_sizes_are_exact(spark, total, sizes):
    split_df = exact_split(
        spark.range(total), "id", {TEST: 0.2, VALIDATION: 0.2}, seed=1
    )
    assert dict(split_df.groupBy("split").count().collect()) == sizes


def test_split_depends_only_on_keys_and_seed(spark, monkeypatch):
    def get_split_labels(df, seed):
        return list(to_indexed_pandas(exact_split(df, "id", {TEST: 0.2}, seed)).split)

    expected = get_split_labels(spark.range(3000), seed=1)
    assert get_split_labels(spark.range(3000), seed=2) != expected
    # Use few histogram bins to force several refinement passes, as happens with billions of rows.
    monkeypatch.setattr(splits, "_HISTOGRAM_BITS", 3)
    assert (
        get_split_labels(spark.range(2999, -1, -1).repartition(5), seed=1) == expected
    )


def test_out_of_range_split_fraction_raises_parameter_error(spark):
    with pytest.raises(ParameterError):
        exact_split(spark.range(5), "id", {TEST: 1.2}, seed=1)


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    records = ({"spread": value, "constant": 0.1} for value in (1, 2, 4, None))
    df = create_dataframe(
        spark, records, "spread double, constant double, empty double"
    )
    scaler = Scaler.fit(df, df.columns)
    assert scaler.scales == (pytest.approx(np.std([1, 2, 4])), 1, None)
    assert df.select(scaler.columns()).first() == (pytest.approx(-1.069045), 0, None)
