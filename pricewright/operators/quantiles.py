"""Medians and percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    spark_partition_id,
    when,
)

from pricewright.operators.ordering import add_running_minimum

SKETCH_SALT_BUCKETS = 256
# The sketch and the points that summarise it each add a relative rank error of at most 1/2000.
SKETCH_ACCURACY = 2000
POINTS_PER_BUCKET = 1000


def sketch_salt() -> Column:
    """Return a salt column to group by, which distributes sketch merging across many tasks."""
    return pmod(spark_partition_id(), lit(SKETCH_SALT_BUCKETS))


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, key: str
) -> DataFrame:
    """Return the exact `median` of each group's non-null values. The unique `key` distributes ties across slices."""
    non_null_df = df.filter(col(value_col).isNotNull()).select(
        *group_cols, value_col, key
    )
    n = count("*")
    midpoints = non_null_df.groupBy(*group_cols).agg(
        sequence(ceil(n / 2), floor(n / 2) + 1).alias("positions")
    )
    return (
        add_running_minimum(non_null_df, group_cols, [value_col, key])
        .join(
            midpoints.select(*group_cols, explode("positions").alias("position")),
            [*group_cols, "position"],
        )
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )


def approximate_percentiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate `quantile` per group and `percentile`, with exact value_count, min_value and max_value.

    The rank error is at most 0.1% of the group size. Each salt bucket is summarised as evenly spaced
    quantile points, and the final quantiles are computed from all buckets' points, weighted by bucket
    size. This avoids merging every task's sketch in a single task.
    """
    grid = expr(
        f"array({', '.join(f'{(step + 0.5) / POINTS_PER_BUCKET}D' for step in range(POINTS_PER_BUCKET))})"
    )
    buckets = (
        df.withColumn("_lane", sketch_salt())
        .groupBy(group_col, "_lane")
        .agg(
            count(value_col).alias("size"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            percentile_approx(value_col, grid, SKETCH_ACCURACY).alias("points"),
        )
    )
    summaries = (
        buckets.select(
            group_col,
            "size",
            "lowest",
            "highest",
            posexplode_outer("points").alias("point_no", "point"),
        )
        .groupBy(group_col)
        .agg(
            F.sum(when(col("point_no") == 0, col("size")).otherwise(0)).alias(
                "value_count"
            ),
            F.min("lowest").alias("min_value"),
            F.max("highest").alias("max_value"),
            F.percentile(
                "point", [percentile / 100 for percentile in percentiles], col("size")
            ).alias("quantiles"),
        )
    )
    return summaries.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percentile")
    ).select(
        group_col,
        "percentile",
        "value_count",
        "min_value",
        "max_value",
        get("quantiles", "index").alias("quantile"),
    )
