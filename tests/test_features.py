"""Tests for feature table primary keys, upserts and lookups."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import isnull

from pricewright.errors import FeatureLookupError, KeyViolationError
from pricewright.operators import features
from pricewright.operators.features import (
    FeatureLookup,
    FeatureStore,
    FeatureTable,
    attach_features,
)
from pricewright.operators.upserts import GROWTH
from pricewright.plans.feature_tables import build_feature_store, upsert_house_features
from pricewright.sources.records import create_dataframe
from pricewright.sources.workspace import SILVER
from tests.support import assert_same_rows, get_executed_plan, simulate_restart


def sizes(spark, *rows):
    columns = ("id", "size", "revision")
    return create_dataframe(
        spark,
        (dict(zip(columns, row)) for row in rows),
        "id bigint, size bigint, revision int",
    )


def save_sizes_table(spark, workspace, row_count, **layout):
    df = sizes(spark, *((key, key) for key in range(row_count)))
    table = FeatureStore(workspace).storage("sizes")
    table.create(df, ["id"], "Sizes", **layout)
    return table


def content(table):
    return sorted((row.id, row.size) for row in table.read().collect())


@pytest.mark.parametrize("keys", [(1, 1), (1, None)], ids=["repeated", "null"])
def test_invalid_primary_key_prevents_table_creation(spark, workspace, keys):
    with pytest.raises(KeyViolationError):
        FeatureStore(workspace).save(
            FeatureTable("sizes", ["id"], sizes(spark, *((key, 0) for key in keys)))
        )
    assert (
        list(FeatureStore(workspace))
        == list(FeatureStore(simulate_restart(workspace)))
        == []
    )


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": ["size"]}, {"layered": True}], ids=str
)
def test_upsert_replaces_entire_row_with_latest_revision(spark, workspace, layout):
    table = save_sizes_table(spark, workspace, 3, recency=["revision"], **layout)
    table.upsert(sizes(spark, (1, None, 5), (7, 70, 5)))
    table.upsert(sizes(spark, (1, 11, 4), (7, 71, 6)))
    with pytest.raises(KeyViolationError):
        table.upsert(sizes(spark, (2, 20), (2, 21)))

    assert content(table) == [(0, 0), (1, None), (2, 2), (7, 71)]
    stored_table = FeatureStore(workspace)["sizes"]
    assert (stored_table.key, stored_table.description) == (["id"], "Sizes")


def test_layered_upserts_are_append_only_until_compaction(spark, workspace):
    def upsert_all_rows(size):
        table.upsert(sizes(spark, *((key, size) for key in range(100))))
        assert content(table) == [(key, size) for key in range(100)]

    table = save_sizes_table(spark, workspace, 100, layered=True)
    for size in range(1, GROWTH):
        files_before = set(table.table.read().inputFiles())
        upsert_all_rows(size)
        assert files_before < set(table.table.read().inputFiles())
    table = FeatureStore(simulate_restart(workspace)).storage("sizes")
    upsert_all_rows(GROWTH)
    assert table.table.read().count() == 100


@pytest.mark.usefixtures("as_if_large")
def test_fixed_size_table_is_broadcast_only_within_size_limit(spark, monkeypatch):
    def is_broadcast():
        tables = {"sizes": FeatureTable("sizes", ["id"], sizes(spark, (1, 10)))}
        lookups = [FeatureLookup("sizes", ["id"], fixed_size=True)]
        return "BroadcastExchange" in get_executed_plan(
            attach_features(spark.range(3), tables, lookups)
        )

    assert is_broadcast()
    monkeypatch.setattr(features, "MAX_FIXED_BYTES", 1)
    assert not is_broadcast()


def test_lookups_preserve_fact_rows_and_put_label_last(spark):
    records = ({"price": 9, "item": item, "edition": 2} for item in (1, 1, 5, None))
    facts_df = create_dataframe(spark, records, "price int, item bigint, edition int")
    tables = {
        "sizes": FeatureTable(
            "sizes", ["id", "revision"], sizes(spark, (1, 10, 1), (1, 20, 2))
        )
    }
    result_df = attach_features(
        facts_df,
        tables,
        [FeatureLookup("sizes", ["item", "edition"])],
        "price",
        exclude=["edition"],
    )
    assert result_df.columns == ["item", "size", "price"]
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, 20, 9),
        (1, 20, 9),
        (5, None, 9),
        (None, None, 9),
    ]


@pytest.mark.parametrize(
    ("lookups", "options", "complaint"),
    [
        ([FeatureLookup("colours", ["id"])], {}, "unknown feature table"),
        ([FeatureLookup("sizes", ["id"], ["weight"])], {}, "unknown feature of"),
        ([FeatureLookup("sizes", ["item"], ["size"])], {}, "unknown lookup key"),
        ([FeatureLookup("sizes", ["id", "revision"], ["size"])], {}, "cannot match"),
        ([FeatureLookup("sizes", ["id"])], {}, "named like"),
        ([FeatureLookup("sizes", ["id"], ["size"])] * 2, {}, "named like"),
        ([], {"label": "price"}, "unknown label"),
        ([], {"exclude": ["size"]}, "unknown column to exclude"),
    ],
)
def test_rejects_invalid_lookups(spark, lookups, options, complaint):
    tables = {"sizes": FeatureTable("sizes", ["id"], sizes(spark))}
    with pytest.raises(FeatureLookupError, match=complaint):
        attach_features(sizes(spark).drop("size"), tables, lookups, **options)


def test_build_feature_store_is_idempotent(spark, odd_dir, workspace):
    first_result = build_feature_store(spark, odd_dir, workspace=workspace).toArrow()
    assert_same_rows(
        build_feature_store(spark, odd_dir, workspace=simulate_restart(workspace)),
        first_result,
    )
    assert list(FeatureStore(workspace)) == ["date_features", "house_features"]


def test_updates_with_null_house_id_are_quarantined(spark, odd_dir, workspace):
    upsert_house_features(spark, odd_dir, workspace=workspace)
    null_key_df = spark.read.parquet(f"{odd_dir}/house_updates.parquet").filter(
        isnull("house_id")
    )
    assert (
        workspace.table(SILVER, "house_update_quarantine").read().count()
        == null_key_df.count()
        > 0
    )
