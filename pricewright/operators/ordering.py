"""Skew-resistant row numbering, running minima and top-N ranking.

A plain window function processes each group in a single task. These operators first process slices
of a group in parallel, then combine only a few rows per slice.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from pricewright.sources.records import create_dataframe
from pricewright.sources.scratch import materialize

# `monotonically_increasing_id` stores the partition id from this bit up, and the row index in the lower bits.
_PARTITION_BIT = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, ordered by `order_by` and beginning at `start`."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so materialize to fix them before counting the rows in each slice.
    indexed_df = materialize(
        sorted_df.withColumn("_mark", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_slice", shiftright("_mark", _PARTITION_BIT))

    sizes = sorted(indexed_df.groupBy("_slice").count().collect())
    starts = accumulate((size for _, size in sizes), initial=start)
    offsets = [
        {"_slice": idx, "_shift": first - (idx << _PARTITION_BIT)}
        for (idx, _), first in zip(sizes, starts)
    ]
    offsets_df = broadcast(
        create_dataframe(df.sparkSession, offsets, "_slice bigint, _shift bigint")
    )
    row_number = (col("_mark") + col("_shift")).alias(output_col)
    return indexed_df.join(offsets_df, "_slice").select(*df.columns, row_number)


def add_running_minimum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lowest_of: Column | None = None,
    slice_id: Column | None = None,
    *,
    gathered: bool = False,
    count_waits: bool = False,
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and `lowest_so_far`, the running minimum of `lowest_of`.

    `lowest_so_far` is null until the first non-null value. `improves` is true if the row's value is strictly
    less than all earlier ones. With `count_waits`, `waited` counts the consecutive rows without
    improvement, up to and including the current row. The grouping columns in `keys` must not be null.

    `slice_id` optionally assigns rows to slices of bounded size, and must be non-decreasing in
    `order_by` order; rows where it is null are dropped. By default, range partitioning produces evenly
    sized slices. Set `gathered` if each group is already in a single partition, to scan the rows
    without repartitioning.
    """
    value = lit(None).cast("double") if lowest_of is None else lowest_of
    if slice_id is not None:
        # Spark infers these filters on one side of the slice join. Applying them to both enables shuffle reuse.
        df = df.filter(reduce(operator.and_, map(isnotnull, [*keys, slice_id])))
    result = (
        _scan_groups(df, keys, order_by, value)
        if gathered
        else _scan_slices(df, keys, order_by, value, slice_id)
    )
    rows_since_minimum = col("_place") - zeroifnull("_lowest_place")
    return result.select(
        *df.columns,
        col("_place").alias("position"),
        least("_lowest_before", value).alias("lowest_so_far"),
        _is_new_minimum(value, col("_lowest_before")).alias("improves"),
        *([rows_since_minimum.alias("waited")] if count_waits else []),
    )


def top_n_per_group(
    df: DataFrame, group_col: str, score_col: str, key: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by descending score, then ascending `key`, with a 1-based rank in `place`.

    None of the three columns may be null. Rows sharing a key are assumed identical and take one rank. Spark
    applies the rank limit in each task before the shuffle, so a large group does not overload one task.
    """
    window = Window.partitionBy(group_col).orderBy(desc(score_col), key)
    return (
        df.withColumn("place", dense_rank().over(window))
        .filter(col("place") <= n)
        .distinct()
    )


def _scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add `_place` (row number), `_lowest_before` (prior minimum) and `_lowest_place` (row of the last new minimum)."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window, running_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    new_min_position = when(
        _is_new_minimum(value, col("_lowest_before")), col("_place")
    )
    return df.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("_place"),
        F.min(value).over(preceding_window).alias("_lowest_before"),
    ).withColumn("_lowest_place", F.max(new_min_position).over(running_window))


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    slice_id: Column | None,
) -> DataFrame:
    """Compute the same columns as `_scan_groups` by scanning each slice and merging in earlier slices' aggregates."""
    slice_key = [*keys, "_slice"]
    if slice_id is None:
        range_partitioned = df.repartitionByRange(*keys, *order_by)
        sliced = materialize(
            range_partitioned.withColumn("_slice", spark_partition_id())
        )
    else:
        sliced = df.withColumn("_slice", slice_id).repartition(*slice_key)
    scanned = _scan_groups(sliced, slice_key, order_by, value)

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_count = zeroifnull("_carried_rows")
    prefix_min = col("_carried_lowest")

    def get_new_min_position(slice_min: Column) -> Column:
        return when(
            _is_new_minimum(slice_min, prefix_min), prefix_count + col("_lowest_place")
        )

    prefix_stats = (
        scanned.groupBy(slice_key)
        .agg(
            count("*").alias("size"),
            F.min(value).alias("lowest"),
            F.max("_lowest_place").alias("_lowest_place"),
        )
        .withColumn("_carried_rows", F.sum("size").over(preceding_window))
        .withColumn("_carried_lowest", F.min("lowest").over(preceding_window))
        .withColumn(
            "_carried_place",
            F.max(get_new_min_position(col("lowest"))).over(preceding_window),
        )
        .filter(col("_carried_rows").isNotNull())
        .select(*slice_key, "_carried_rows", "_carried_lowest", "_carried_place")
    )
    return scanned.join(prefix_stats, slice_key, "left").withColumns(
        {
            "_place": prefix_count + col("_place"),
            "_lowest_before": least("_lowest_before", prefix_min),
            "_lowest_place": coalesce(
                get_new_min_position(least("_lowest_before", value)), "_carried_place"
            ),
        }
    )


def _is_new_minimum(value: Column, previous_min: Column) -> Column:
    return coalesce(value < previous_min, value.isNotNull())
