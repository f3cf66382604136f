"""Resolve parent-child chains of any depth to their root nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from pricewright.operators.joins import join_skewed
from pricewright.sources.scratch import materialize


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Compute `root`, `depth`, `total_weight` and `broken` for each node (`node`, `link`, `weight`).

    The root is the first node on the path whose link is null or references a missing node (`broken`).
    All four columns are null for a node whose path leads into a cycle.

    Uses pointer jumping: each pending path is extended by the full path of the node it has reached, so
    paths double in length and a chain of n links takes log2(n) joins. While any pending path has a
    root, each iteration resolves at least one; when none is resolved, only cycles remain.
    """
    paths = materialize(
        nodes.select(
            "node",
            "weight",
            col("node").alias("root"),
            lit(0).cast("bigint").alias("depth"),
            col("weight").alias("total_weight"),
            col("link").alias("ahead"),
            lit(False).alias("broken"),
        )
    )
    is_pending = col("ahead").isNotNull()
    resolved = paths.filter(~is_pending)
    pending = paths.filter(is_pending)
    previous_count = None
    pending_count = pending.count()
    while pending_count and pending_count != previous_count:
        paths = materialize(_extend_paths(pending, resolved.unionByName(pending)))
        resolved = resolved.unionByName(paths.filter(~is_pending))
        pending = paths.filter(is_pending)
        previous_count = pending_count
        pending_count = pending.count()
    return resolved.drop("ahead").unionByName(
        pending.select("node", "weight"), allowMissingColumns=True
    )


def _extend_paths(pending_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    ancestor_paths = all_paths.select(
        col("node").alias("ahead"),
        struct("root", "depth", "total_weight", "ahead", "broken").alias("onward"),
    )
    return join_skewed(
        pending_paths, ancestor_paths, ["ahead"], spread_by=["node"]
    ).select(
        "node",
        "weight",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce(col("onward.depth") + 1, lit(0))).alias("depth"),
        (col("total_weight") + coalesce("onward.total_weight", lit(0))).alias(
            "total_weight"
        ),
        col("onward.ahead").alias("ahead"),
        coalesce("onward.broken", lit(True)).alias("broken"),
    )
