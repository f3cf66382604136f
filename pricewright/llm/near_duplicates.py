"""N-gram Jaccard self-join: generate candidates with an LSH forest, then verify them on full shingle sets.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are represented by
the one with the smallest id. Representatives that share a trie node are grouped into size-bounded
*blocks*, and two blocks that share a node form a *tile*. A task computes all intersections in a tile as
one matrix product and returns one row per document: its link count in the tile and the smallest id it is
connected to. A small group fits in one tile. A very large group is pruned first (see `crowds`), and the
remainder is split into many tiles across executors.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    countDistinct,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from pricewright.llm.arrays import (
    MAX_BATCH_BYTES,
    RaggedArray,
    gather_ranges,
    mix64,
    find_group_bounds,
    split_by_weight,
    rebatch_by_key,
)
from pricewright.llm.components import find_connected_components
from pricewright.llm.crowds import filter_linkable_candidates, merge_equivalent_members
from pricewright.llm.frames import (
    Batches,
    IntermediateTables,
    repartition_small_input,
    select_id_and_text_bytes,
    quoted,
    require,
    saved,
)
from pricewright.llm.lsh_forest import (
    LSHForestSettings,
    compute_signatures,
    choose_prefix_depth,
    find_candidate_leaves,
    build_shingle_sets,
)
from pricewright.operators.joins import join_skewed

BLOCK_DOCUMENTS = 1024
# A document with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 512
# Documents with the same hub count as a large group if they need at least this many blocks.
_LARGE_GROUP_MIN_BLOCKS = 3
_COLUMNS_PER_PRODUCT = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    settings: LSHForestSettings = LSHForestSettings(),
    block_documents: int = BLOCK_DOCUMENTS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per `doc_id` with its `class_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their word shingle sets meets the threshold.
    `n_links` counts a document's links, including exact duplicates, and `class_id` is the smallest id in
    its connected component. Words are compared exactly, using 64-bit shingle hashes. There are no false
    positives; pairs at the threshold are found with the target recall, and more similar pairs with higher recall.

    With `count_links=False`, the clusters are the same but `n_links` is omitted. Documents already known to
    be in the same cluster then need no comparison, so a very large group of near-duplicates takes linear time.

    A text shorter than one shingle is linked only to texts with the same words, so null, empty and blank
    texts form one cluster. Rows that share an id are treated as one document and must have the same text.
    Rows with a null id are dropped, and other columns are ignored.
    """
    require(block_documents >= 1, "block_documents must be at least 1")
    texts = select_id_and_text_bytes(docs).filter(col("doc_id").isNotNull())
    with IntermediateTables() as steps:
        signatures = steps.save(
            compute_signatures(repartition_small_input(texts), settings)
        )
        digest_groups = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first"), countDistinct("doc_id").alias("copies")
        )
        members = steps.save(
            join_skewed(
                signatures, digest_groups, ["digest"], "inner", spread_by=["doc_id"]
            ).drop("digest")
        )
        representatives, membership = members.filter("doc_id = first"), members.select(
            "doc_id", "first", "copies"
        )

        depth = choose_prefix_depth(
            dict(representatives.groupBy("probe_depth").count().collect()), settings
        )
        leaves = steps.save(find_candidate_leaves(representatives, depth))
        candidates = steps.save(
            _find_candidates(leaves, representatives.withColumn("distant", lit(False)))
        )
        hub_links = candidates.select("doc_id", "hub").limit(0)
        if _has_large_group(candidates, block_documents):
            texts = steps.save(texts.join(candidates, "doc_id", "semi"))
            linkable = filter_linkable_candidates(candidates, texts, settings, steps)
            membership, remaining = steps.save(
                merge_equivalent_members(membership, linkable)
            ), linkable.filter("doc_id = twin")
            candidates = steps.save(
                _find_candidates(
                    remaining.select("doc_id", explode("nodes").alias("node")),
                    remaining,
                )
            )
            if not count_links and _has_large_group(candidates, block_documents):
                hub_links = _find_hub_links(
                    candidates, texts, settings, block_documents, steps
                )
        verified = steps.save(
            _verified(
                _assign_block_pairs(candidates, hub_links, block_documents, steps),
                texts,
                settings,
            )
        )

        roots = find_connected_components(
            verified.select("first", "leader").union(hub_links), steps
        ).toDF("first", "root")
        linked = (
            verified.groupBy("first")
            .agg(F.sum("links").alias("links"))
            .join(roots, "first", "full")
        )
        grouped_by_doc = join_skewed(
            membership, steps.save(linked), ["first"], spread_by=["doc_id"]
        ).groupBy("doc_id")
        n_links = F.max(col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
        result = saved(
            grouped_by_doc.agg(
                F.min(coalesce("root", "first")).alias("class_id"), n_links
            )
        )
    return result if count_links else result.drop("n_links")


def remove_near_duplicates(
    docs: DataFrame, settings: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row for the smallest id in each `cluster_near_duplicates` cluster.

    Rows with a null id are always kept.
    """
    representative_ids = (
        cluster_near_duplicates(docs, settings, count_links=False)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    deduplicated = (
        docs.join(representative_ids, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
        .select(*map(quoted, docs.columns))
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def compute_intersection_sizes(
    sets: RaggedArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in `rows` with every other set in `columns`.

    Elements that occur in exactly the same sets, such as the shingles of a shared passage, are collapsed
    into one weighted column in the matrix product.
    """
    order = np.argsort(sets.values)
    set_ids = np.repeat(np.arange(len(sets.lengths)), sets.lengths)[order]
    element_bounds = find_group_bounds(sets.values[order])
    set_counts = np.diff(element_bounds)
    membership_hashes = np.add.reduceat(mix64(set_ids + 1), element_bounds[:-1])
    shared_idx = np.flatnonzero(set_counts > 1)
    _, unique_idx, weights = np.unique(
        membership_hashes[shared_idx], return_index=True, return_counts=True
    )

    counts = np.zeros((len(rows), len(columns)))
    for start in range(0, len(unique_idx), _COLUMNS_PER_PRODUCT):
        chunk = slice(start, start + _COLUMNS_PER_PRODUCT)
        chunk_set_ids = gather_ranges(
            set_ids,
            element_bounds[shared_idx[unique_idx[chunk]]],
            set_counts[shared_idx[unique_idx[chunk]]],
        )
        incidence = np.zeros((len(sets.lengths), len(chunk_set_ids.lengths)))
        incidence[
            chunk_set_ids.values,
            np.repeat(np.arange(incidence.shape[1]), chunk_set_ids.lengths),
        ] = 1
        counts += (incidence[rows] * weights[chunk]) @ incidence[columns].T
    return counts.astype(np.int64)


def _find_candidates(leaves: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return documents that share trie `nodes` with others, each with its `hub`: the smallest id in those nodes.

    Similar documents usually have the same hub, so assigning blocks by hub keeps them together.
    """
    nodes = leaves.groupBy("node").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    colliding_leaves = join_skewed(
        leaves, nodes.filter("hub < last"), ["node"], "inner", spread_by=["doc_id"]
    )
    hubs = colliding_leaves.groupBy("doc_id").agg(
        F.min("hub").alias("hub"), collect_set("node").alias("nodes")
    )
    metadata = representatives.select(
        "doc_id", "n_shingles", "checksum", "copies", "distant"
    ).dropDuplicates(["doc_id"])
    return hubs.join(metadata, "doc_id")


def _count_required_blocks(
    candidates: DataFrame, group_cols: list[str], block_documents: int
) -> DataFrame:
    n_slots = F.sum(
        least(ceil(col("n_shingles") / _SHINGLES_PER_SLOT), lit(block_documents))
    )
    return candidates.groupBy(group_cols).agg(
        ceil(n_slots / block_documents).alias("blocks")
    )


def _assign_blocks(
    candidates: DataFrame, group_cols: list[str], block_documents: int
) -> DataFrame:
    """Add each document's `block` id and the number of `blocks` its group requires."""
    block_counts = _count_required_blocks(candidates, group_cols, block_documents)
    with_block_counts = join_skewed(
        candidates, block_counts, group_cols, "inner", spread_by=["doc_id"]
    )
    return with_block_counts.withColumn(
        "block", xxhash64(*group_cols, pmod(xxhash64("doc_id"), "blocks"))
    )


def _all_block_ids(group_cols: list[str]) -> Column:
    return transform(
        sequence(lit(0), col("blocks") - 1),
        lambda block_idx: xxhash64(*group_cols, block_idx),
    )


def _has_large_group(candidates: DataFrame, block_documents: int) -> bool:
    return (
        not _count_required_blocks(candidates, ["hub"], block_documents)
        .filter(col("blocks") >= _LARGE_GROUP_MIN_BLOCKS)
        .isEmpty()
    )


def _find_hub_links(
    candidates: DataFrame,
    texts: DataFrame,
    settings: LSHForestSettings,
    block_documents: int,
    steps: IntermediateTables,
) -> DataFrame:
    """Return `doc_id` and `hub` for documents in large groups that are connected to their hub within their block.

    The hub is replicated to every block of its group before verification.
    """
    with_blocks = _assign_blocks(candidates.drop("nodes"), ["hub"], block_documents)
    large_group_docs = steps.save(
        with_blocks.filter(col("blocks") >= _LARGE_GROUP_MIN_BLOCKS)
    )
    replicated_hubs = (
        large_group_docs.select("hub", "blocks")
        .distinct()
        .select("hub", explode(_all_block_ids(["hub"])))
    )
    grouped_by_doc = (
        large_group_docs.select("doc_id", "block")
        .union(replicated_hubs)
        .groupBy("doc_id", lit(1).alias("copies"))
    )
    block_pairs = grouped_by_doc.agg(
        collect_set(struct("block", col("block").alias("met"))).alias("seats")
    )
    verified_links = (
        _verified(block_pairs, texts, settings)
        .select("first", "leader")
        .toDF("doc_id", "hub")
    )
    return steps.save(
        large_group_docs.select("doc_id", "hub").join(
            verified_links, ["doc_id", "hub"], "semi"
        )
    )


def _assign_block_pairs(
    candidates: DataFrame,
    hub_links: DataFrame,
    block_documents: int,
    steps: IntermediateTables,
) -> DataFrame:
    """Pair each document's block with every block of the groups it shares a trie node with, in the `seats` column.

    For each hub, the documents in `hub_links` form a separate group that is not compared with itself.
    Documents flagged `distant` also form a separate group and are never compared with any `distant` document.
    """
    group_cols = ["hub", "tied", "distant"]
    flagged = candidates.join(
        hub_links.withColumn("tied", lit(True)), ["doc_id", "hub"], "left"
    ).fillna({"tied": False})
    with_blocks = _assign_blocks(flagged, group_cols, block_documents)
    doc_nodes = steps.save(
        with_blocks.withColumn("node", explode("nodes")).drop("nodes", "n_shingles")
    )

    groups_at_node = doc_nodes.select(
        "node", struct(*group_cols, "blocks").alias("other")
    ).distinct()
    doc_group_pairs = join_skewed(
        doc_nodes, groups_at_node, ["node"], "inner", spread_by=["doc_id"]
    )
    required_pairs = doc_group_pairs.filter(
        "NOT (tied AND other.tied AND hub = other.hub) AND NOT (distant AND other.distant)"
    )
    with_other_blocks = (
        required_pairs.select("doc_id", "copies", "block", "other.*")
        .distinct()
        .withColumn("met", _all_block_ids(group_cols))
    )
    block_pairs = transform(
        "met", lambda other_block: struct("block", other_block.alias("met"))
    )
    return with_other_blocks.groupBy("doc_id", "copies").agg(
        flatten(collect_list(block_pairs)).alias("seats")
    )


def _verified(
    seats: DataFrame, texts: DataFrame, settings: LSHForestSettings
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity within the block pairs (tiles) listed in `seats`.

    Return one row per tile and linked document (`first`), with its link count (`links`) and the
    smallest id it is connected to in that tile (`leader`).
    """

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "low", "high"):
            tile_bounds = find_group_bounds(
                batch["low"].to_numpy(), batch["high"].to_numpy()
            )
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), tile_bounds[:-1]
            )
            for start, end in split_by_weight(tile_bytes, MAX_BATCH_BYTES):
                yield _verify_tiles(
                    batch[tile_bounds[start] : tile_bounds[end]],
                    tile_bounds[start : end + 1] - tile_bounds[start],
                    settings,
                )

    candidates = (
        texts.join(seats, "doc_id")
        .dropDuplicates(["doc_id"])
        .select("*", inline("seats"))
    )
    tile_keys = least("block", "met").alias("low"), greatest("block", "met").alias(
        "high"
    )
    tiled = candidates.select(*tile_keys, "block", "doc_id", "copies", "text")
    partitioned = tiled.repartition("low", "high").sortWithinPartitions("low", "high")
    return partitioned.mapInArrow(
        verify_batches, "first bigint, leader bigint, links bigint"
    )


def _verify_tiles(
    docs: pa.RecordBatch, tile_bounds: np.ndarray, settings: LSHForestSettings
) -> pa.RecordBatch:
    sets = build_shingle_sets(docs["text"], settings.shingle_words)
    sizes = sets.lengths
    ids, copies, block, low, high = (
        docs[name].to_numpy() for name in ("doc_id", "copies", "block", "low", "high")
    )
    component_labels = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for start, end in pairwise(tile_bounds.tolist()):
        set_bounds = sets.bounds[start : end + 1]
        tile_sets = RaggedArray(
            sets.values[set_bounds[0] : set_bounds[-1]], set_bounds - set_bounds[0]
        )
        # When a block is paired with itself, every document is both a row and a column.
        rows, columns = (
            start + np.flatnonzero(block[start:end] == side[start])
            for side in (low, high)
        )
        intersection = compute_intersection_sizes(
            tile_sets, rows - start, columns - start
        )
        union = sizes[rows, None] + sizes[columns] - intersection
        adjacency = settings.reached(intersection, union) & (rows[:, None] != columns)
        link_counts[rows], link_counts[columns] = (
            adjacency @ copies[columns],
            copies[rows] @ adjacency,
        )
        _propagate_min_labels(component_labels, adjacency, rows, columns)
    return pa.record_batch(
        {"first": ids, "leader": component_labels, "links": link_counts}
    ).filter(link_counts > 0)


def _propagate_min_labels(
    labels: np.ndarray, adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> None:
    """Propagate the minimum label along links, in place, until linked documents have the same label."""
    while (adjacency & (labels[rows, None] != labels[columns])).any():
        labels[rows] = np.minimum(
            labels[rows],
            np.where(adjacency, labels[columns], labels[rows, None]).min(axis=1),
        )
        min_neighbour_labels = np.where(
            adjacency, labels[rows, None], labels[columns]
        ).min(axis=0)
        labels[columns] = np.minimum(labels[columns], min_neighbour_labels)
