"""Fact-to-dimension equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
# A key outside the top 100 accounts for under 1% of the rows. Such keys are
# joined unsalted, and adaptive query execution handles any remaining skew.
MAX_HOT_KEYS = 100
# Sample counts below this are noise, and represent too few rows to matter.
MIN_HOT_KEY_SAMPLES = 20
# Salt buckets hash to arbitrary partitions; several small buckets per partition balance the load.
SALTS_PER_PARTITION = 8


def join_skewed(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware equivalent of `facts.join(dimension, on, how)` for inner, left, semi and anti joins.

    If either side fits the session's broadcast threshold, no salting is needed. Otherwise hot keys,
    including null, are detected from a sample of the facts. Their fact rows are salted across all
    shuffle partitions, and only their dimension rows are replicated.

    The salt is derived from the input partition id and, for a finer split, any `spread_by` columns.
    If the facts are expensive to compute, pass a cheaper DataFrame with all their keys as `keys_like`.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would keep the repeated dimension rows")
    join_keys = list(on)
    key_source = facts if keys_like is None else keys_like
    if _fits_broadcast(dimension) or _fits_broadcast(key_source):
        return facts.join(
            prune_dimension(dimension, key_source, join_keys), join_keys, how
        )

    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in join_keys)
    )
    hot_hashes = _find_hot_key_hashes(key_source, key_hash, num_partitions)
    if not hot_hashes:
        return facts.join(dimension, join_keys, how)

    # Use a deterministic salt so that a retried task produces the same values.
    num_salts = when(
        key_hash.isin(hot_hashes), num_partitions * SALTS_PER_PARTITION
    ).otherwise(1)
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *spread_by), num_salts)
    )
    salted_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_salt"], how).drop("_salt")


def prune_dimension(
    dimension: DataFrame, facts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter the dimension to keys in `facts` if only the facts can be broadcast; otherwise return it unchanged.

    Spark cannot broadcast the left side of a left or anti join, so it would shuffle the entire
    dimension to join one small batch.
    """
    if _fits_broadcast(dimension) or not _fits_broadcast(facts):
        return dimension
    return dimension.join(facts.select(*on), list(on), "semi")


def build_hot_key_filter(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate matching rows whose key would overload a task, or None if there are no hot keys.

    If there are too many hot keys to list, the predicate matches all rows.
    """
    if _fits_broadcast(rows):
        return None
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = _find_hot_key_hashes(rows, xxhash64(key), num_partitions)
    if not hot_hashes:
        return None
    return (
        xxhash64(key).isin(hot_hashes) if len(hot_hashes) < MAX_HOT_KEYS else lit(True)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the query planner's size estimate, which is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _fits_broadcast(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def _find_hot_key_hashes(
    facts: DataFrame, key_hash: Column, num_partitions: int
) -> list[int]:
    """Return the hashes of keys that would each fill at least half of an average shuffle partition."""
    counts_df = (
        facts.sample(SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    counts = dict(counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect())
    sample_size = counts.pop(None, 0)
    return [
        key
        for key, count in counts.items()
        if count >= max(MIN_HOT_KEY_SAMPLES, sample_size / num_partitions / 2)
    ]
