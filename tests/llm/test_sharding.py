"""Tests for the differencing partition heuristic and shard assignment invariants."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pricewright.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def make_variable_length_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        f"{index} " + "x" * int(rng.lognormvariate(5, 1.2)) for index in range(count)
    ]


@pytest.mark.parametrize(
    ("sizes", "loads", "sums"),
    [
        # Differencing leaves an imbalance of 2 here; greedy assignment to the least-loaded shard leaves 4.
        ([8, 7, 6, 5, 4], [0, 0], [14, 16]),
        ([8, 7, 6, 5, 4], [0, 0, 0], [8, 11, 11]),
        ([3, 3, 2, 1], [0, 9, 3], [6, 6, 9]),
        ([5], [0, 0, 0], [0, 0, 5]),
    ],
)
def test_partition_by_differencing(sizes, loads, sums):
    assert (
        sorted(
            np.bincount(partition_by_differencing(sizes, loads), sizes, len(loads))
            + loads
        )
        == sums
    )


def test_oversized_group_is_isolated_and_other_shards_are_balanced(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *make_variable_length_texts(3000),
                *["hot " * 200] * 1500,
                "long " * 20_000,
                "heavy " * 9000,
            ]
        )
    ]
    rows += [rows[20], rows[20], (None, "no id"), (None, None)]
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["shard", "part", "_digest", "a.b"], lit("given"))
    )
    result = (
        assign_shards(docs, shards=6, block_groups=500).toPandas().fillna({"text": ""})
    )

    assert len(result) == len(rows) and (
        result[["part", "_digest", "a.b"]] == "given"
    ).all(axis=None)
    assert (result["size"] == result.text.str.encode("utf-8").str.len() + 1).all()
    assert (result.groupby(result.text.map(str.encode)).shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )
    *other_sizes, max_size = sorted(result.groupby("shard")["size"].sum())
    assert (
        max_size == 1500 * 801
        and len(other_sizes) == 5
        and other_sizes[-1] - other_sizes[0] < 0.0005 * other_sizes[0]
    )


def test_shards_are_deterministic_and_written_in_slot_order(spark, tmp_path):
    rows = list(enumerate(make_variable_length_texts(200)))
    sharded_df = assign_shards(make_documents_df(spark, rows, 1), 3)
    assert sorted(sharded_df.collect()) == sorted(
        assign_shards(make_documents_df(spark, rows[::-1], 4), 3).collect()
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files_by_shard = (
        sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        for shard in range(3)
    )
    slots_by_shard = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 200 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(make_documents_df(spark, {}), 4).select("shard", "slot").collect()
        == []
    )
