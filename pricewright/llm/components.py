"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from pricewright.llm.frames import IntermediateTables
from pricewright.operators.joins import join_skewed


def find_connected_components(
    pairs: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Return `node` and `root` for every non-root id in `pairs`, where the root is the component's smallest id.

    The number of iterations is logarithmic in the component size, and the edge count never increases.
    """
    src_col, dst_col = pairs.columns
    directed = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = intermediates.save(directed.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = intermediates.save(_small_star(intermediates.save(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _with_min_neighbour(adjacency: DataFrame) -> DataFrame:
    min_neighbours = adjacency.groupBy("node").agg(
        least(F.min("neighbour"), "node").alias("least")
    )
    return join_skewed(
        adjacency, min_neighbours, ["node"], "inner", spread_by=["neighbour"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    adjacency = _with_min_neighbour(_symmetrize_edges(edges))
    return adjacency.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = _with_min_neighbour(edges.withColumnRenamed("root", "neighbour"))
    return adjacency.selectExpr(
        "IF(neighbour = least, node, neighbour) AS node", "least AS root"
    ).distinct()
