"""Tests for data mixing invariants, and for Sainte-Lague apportionment against a sequential reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import inline, lit

from pricewright.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    resample_documents,
    plan_mix,
    apportion_sainte_lague,
)
from pricewright.sources.records import create_dataframe


def make_source_documents_df(spark, rows, num_partitions=3):
    records = (
        {"doc_id": doc_id, "source": source, "text": "w " * num_words or None}
        for doc_id, source, num_words in rows
    )
    return create_dataframe(
        spark, records, "doc_id bigint, source string, text string"
    ).repartition(num_partitions)


def make_weights_df(spark, **weights):
    return create_dataframe(
        spark,
        ({"source": s, "weight": w} for s, w in weights.items()),
        "source string, weight double",
    )


def test_apportionment_allocates_by_highest_quotient(spark):
    rng, records, expected = random.Random(0), [], {}
    for group_id in range(150):
        targets = [
            float(rng.choice([0, 1, 3, 3, 9, rng.randrange(1000)]))
            for _ in range(rng.randint(1, 9))
        ]
        capacity, allocations = rng.choice([0, 1, 2, 7, 300]), [0] * len(targets)
        for _ in range(capacity if any(targets) else 0):
            allocations[
                max(
                    range(len(targets)),
                    key=lambda i: targets[i] / (2 * allocations[i] + 1),
                )
            ] += 1
        for source, target in enumerate(targets):
            records.append(
                {
                    "house": group_id,
                    "house_size": capacity,
                    "source": source,
                    "target": target,
                }
            )
            expected[group_id, source] = allocations[source]
    result_df = apportion_sainte_lague(
        create_dataframe(
            spark, records, "house int, house_size bigint, source int, target double"
        )
    )
    assert {
        (row.house, row.source): row.seats for row in result_df.collect()
    } == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 5, 2, 1, 5, 2. "a" exceeds its cap only after receiving excess from "B" and "é".
    rows = [(1, "B", 10), (2, "a", 50), (2, "a", 50), (None, "b", 400), (3, "é", 0)]
    rows += [(doc_id, None, 49) for doc_id in range(4, 14)]
    docs_df = make_source_documents_df(spark, rows).withColumns(
        dict.fromkeys(["size", "weight", "_plan", "group"], lit("given"))
    )
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect()
    targets = {"B": 30, "a": 300, "b": 670 / 3, "é": 0, None: 1340 / 3}
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert {
        source: sum(row.taken for row in mix if row.source == source)
        for source in targets
    } == pytest.approx(targets, abs=1)
    assert len(mix) == len(rows) and {
        (row.weight, row["_plan"], row.group) for row in mix
    } == {("given",) * 3}
    for row in mix:
        usage_counts = Counter(
            position
            for _, start, count in row.parts
            for position in range(start, start + count)
        )
        assert (
            usage_counts.total() == row.taken
            and set(usage_counts) <= set(range(row.size))
            and max(usage_counts.values(), default=0) <= 3
        )


def test_allocates_whole_blocks_to_each_shard_by_weight(spark):
    docs_df = make_source_documents_df(
        spark, [(n, "abcd"[n % 4], 40) for n in range(200)]
    )
    mix_df = plan_mix(
        docs_df,
        make_weights_df(spark, a=5, b=2, c=1, x=9),
        MixSettings(shards=4, block_words=100, min_blocks=1),
    )
    shard_totals_df = (
        mix_df.select("source", inline("parts"))
        .groupBy("shard")
        .pivot("source", list("abc"))
        .sum("n_words")
    )
    quotas = [row[1:] for row in shard_totals_df.collect()]
    assert sorted(quotas) == [(1200, 500, 300)] * 2 + [(1300, 500, 200)] * 2


def test_resampling_depends_on_seed_not_partitioning(spark, configure):
    rows = [(n, "ab"[n % 2], 10 + n % 7) for n in range(100)]
    weights_df = make_weights_df(spark, a=3, b=1)

    def count_copies(num_partitions, seed):
        docs_df = make_source_documents_df(spark, rows, num_partitions)
        resampled_df = resample_documents(docs_df, weights_df, MixSettings(seed=seed))
        assert resampled_df.columns == docs_df.columns
        return Counter(row.doc_id for row in resampled_df.collect())

    baseline = count_copies(1, seed=0)
    assert {baseline[n] for n in range(0, 100, 2)} == {1, 2} and {
        baseline[n] for n in range(1, 100, 2)
    } == {0, 1}
    configure("spark.sql.shuffle.partitions", "3")
    assert baseline == count_copies(5, seed=0) != count_copies(5, seed=1)


def test_handles_inputs_with_no_words(spark):
    for rows in ([], [(1, None, 0)]):
        docs_df = make_source_documents_df(spark, rows)
        assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).select(
            "target", "taken"
        ).collect() == [(0, 0)] * len(rows)
