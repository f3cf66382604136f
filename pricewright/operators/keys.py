"""Primary key validation and key-based deduplication."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from pricewright.errors import KeyViolationError
from pricewright.operators.joins import prune_dimension


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their `row_count` and `violation`."""
    has_null = reduce(operator.or_, map(isnull, key))
    return (
        rows.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .withColumn("violation", when(has_null, "null_key").otherwise("repeated"))
    )


def require_valid_key(rows: DataFrame, key: Sequence[str], subject: str) -> None:
    """Raise `KeyViolationError` with the most frequent violations unless `key` is non-null and unique in `rows`."""
    top_violations = [
        row.asDict()
        for row in find_key_violations(rows, key).orderBy(desc("row_count")).take(3)
    ]
    if top_violations:
        raise KeyViolationError(
            f"({', '.join(key)}) is not a key of {subject}; for example: {top_violations}"
        )


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `recency_cols`. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*recency_cols))
    return rows.groupBy(*key).agg(latest.alias("newest")).select(*key, "newest.*")


def filter_new_rows(
    rows: DataFrame, existing: DataFrame | None, key: str, partition: str | None = None
) -> DataFrame:
    """Deduplicate `rows` by key and drop keys already in `existing`. Rows sharing a key are assumed identical.

    Only files that could contain a duplicate are read: those within the input's key range and, if a
    non-null `partition` column such as a month is given, in the partitions present in `rows`.
    """
    deduplicated = rows.dropDuplicates([key])
    if existing is None:
        return deduplicated
    partitions_agg = collect_set(partition) if partition else lit(None)
    min_key, max_key, partition_values = rows.agg(
        F.min(key), F.max(key), partitions_agg
    ).first()
    candidates = existing.filter(col(key).between(min_key, max_key))
    if partition:
        candidates = candidates.filter(col(partition).isin(partition_values))
    return deduplicated.join(
        prune_dimension(candidates.select(key), rows, [key]), key, "anti"
    )
