"""Keyed feature tables, and lookups that join their features to fact tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from pricewright.errors import FeatureLookupError
from pricewright.operators.joins import estimate_size_bytes, join_skewed
from pricewright.operators.upserts import KeyedTable
from pricewright.sources.workspace import FEATURE_STORE, Workspace

MAX_FIXED_BYTES = 64 << 20


@dataclass(frozen=True)
class FeatureTable:
    """A feature table with one row per value of `key`."""

    name: str
    key: Sequence[str]
    rows: DataFrame
    description: str | None = None

    @property
    def features(self) -> list[str]:
        return [name for name in self.rows.columns if name not in self.key]


@dataclass(frozen=True)
class FeatureLookup:
    """A lookup of `features` (all by default) from `table`, joining its key to the fact columns in `by`.

    A `fixed_size` table, which does not grow with the data, is broadcast regardless of the session's
    broadcast threshold, provided its estimated size is at most `MAX_FIXED_BYTES`.
    """

    table: str
    by: Sequence[str]
    features: Sequence[str] | None = None
    fixed_size: bool = False


class FeatureStore(Mapping[str, FeatureTable]):
    """A catalog-backed mapping from names to the feature tables saved in a workspace."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def __getitem__(self, name: str) -> FeatureTable:
        stored = self.storage(name)
        if not stored.table.exists():
            raise KeyError(name)
        return FeatureTable(
            name,
            stored.key(),
            stored.read().drop(*stored.recency()),
            stored.table.description(),
        )

    def __contains__(self, name: str) -> bool:
        return self.storage(name).table.exists()

    def __iter__(self) -> Iterator[str]:
        return iter(self.workspace.table_names(FEATURE_STORE))

    def __len__(self) -> int:
        return len(self.workspace.table_names(FEATURE_STORE))

    def storage(self, name: str) -> KeyedTable:
        return KeyedTable(self.workspace.table(FEATURE_STORE, name))

    def save(self, table: FeatureTable, partition_by: Sequence[str] = ()) -> DataFrame:
        """Save the table with its key and description, rejecting it if any key is null or duplicated."""
        return self.storage(table.name).create(
            table.rows, table.key, table.description, partition_by
        )

    def drop(self, name: str) -> None:
        self.storage(name).table.drop()


def attach_features(
    facts: DataFrame,
    tables: Mapping[str, FeatureTable],
    lookups: Sequence[FeatureLookup],
    label: str | None = None,
    exclude: Sequence[str] = (),
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Build a training or scoring set with the fact columns, then the features, then the label.

    Lookups preserve the row count; a fact with a null or unmatched key gets null features. All names
    are validated up front, and a lookup whose features are all excluded is skipped.
    If `once_per` is given, facts are deduplicated on those columns before the lookups.
    """
    labels = [label] if label else []
    _validate_names(labels, facts.columns, "label")
    resolved = [_resolve_lookup(lookup, tables, facts) for lookup in lookups]

    columns = [name for name in facts.columns if name != label]
    columns += [name for _, features in resolved for name in features]
    lowercase_names = [name.lower() for name in columns + labels]
    duplicate_names = sorted(
        {name for name in lowercase_names if lowercase_names.count(name) > 1}
    )
    if duplicate_names:
        raise FeatureLookupError(
            f"named like a fact column or another feature: {', '.join(duplicate_names)}"
        )
    _validate_names(exclude, columns, "column to exclude")

    df = facts.dropDuplicates(list(once_per)) if once_per else facts
    all_keys = [name for lookup in lookups for name in lookup.by]
    for lookup, (table, features) in zip(lookups, resolved):
        selected_features = [name for name in features if name not in exclude]
        if not selected_features:
            continue
        join_keys = [
            col(table_col).alias(fact_col)
            for table_col, fact_col in zip(table.key, lookup.by)
        ]
        features_df = table.rows.select(*join_keys, *selected_features)
        if lookup.fixed_size and estimate_size_bytes(features_df) <= MAX_FIXED_BYTES:
            df = df.join(broadcast(features_df), list(lookup.by), "left")
        else:
            df = join_skewed(
                df, features_df, lookup.by, spread_by=all_keys, keys_like=facts
            )
    return df.select(*(name for name in columns if name not in exclude), *labels)


def _resolve_lookup(
    lookup: FeatureLookup, tables: Mapping[str, FeatureTable], facts: DataFrame
) -> tuple[FeatureTable, Sequence[str]]:
    if lookup.table not in tables:
        raise FeatureLookupError(f"unknown feature table: {lookup.table}")
    table = tables[lookup.table]
    if len(lookup.by) != len(table.key):
        raise FeatureLookupError(
            f"{table.name} is keyed by {list(table.key)}, which {list(lookup.by)} cannot match"
        )
    features = table.features if lookup.features is None else lookup.features
    _validate_names(lookup.by, facts.columns, "lookup key")
    _validate_names(features, table.features, f"feature of {table.name}")
    return table, features


def _validate_names(
    names: Sequence[str], valid_names: Sequence[str], kind: str
) -> None:
    unknown = [name for name in names if name not in valid_names]
    if unknown:
        raise FeatureLookupError(f"unknown {kind}: {', '.join(unknown)}")
