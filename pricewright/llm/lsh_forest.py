"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, 2005).

Each tree assigns a document a label of `DEPTH` one-byte digits, one per MinHash, so the probability that
two documents match on a digit is approximately their Jaccard similarity. A tree is stored as its sorted
labels: documents under the same trie node share a prefix and are adjacent in sort order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode

from pricewright.llm.arrays import (
    RaggedArray,
    RollingHash,
    lengths_to_bounds,
    mix64,
    split_batches,
    find_group_bounds,
    ragged_indices,
    hash_column_words,
)
from pricewright.llm.frames import Batches, require

# The eighth (most significant) byte of a label holds the tree index.
DEPTH = 7
_MAX_TREES = 128


@dataclass(frozen=True)
class LSHForestSettings:
    """Similarity criteria and the target recall for pairs exactly at the similarity threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.shingle_words >= 1 and 1 <= self.trees <= _MAX_TREES,
            "shingles or trees are out of range",
        )
        require(
            0 < self.threshold <= 1 and 0 < self.target_recall < 1,
            "threshold and recall must be shares",
        )
        require(
            self.expected_recall(1) >= self.target_recall,
            "this threshold and recall need more trees",
        )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a `depth`-digit prefix in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def reached[Counts: (np.ndarray, Column)](
        self, intersection: Counts, union: Counts
    ) -> Counts:
        """Check whether `intersection / union` meets the threshold, using integer arithmetic so exact ties pass."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_words` words, including an empty text, produces a single shingle.
    """
    words = hash_column_words(texts)
    counts = np.maximum(words.lengths - shingle_words + 1, 1)
    doc_idx, positions = ragged_indices(counts)
    starts = words.bounds[doc_idx] + positions
    hashes = RollingHash(words.values).between(
        starts, np.minimum(starts + shingle_words, words.bounds[doc_idx + 1])
    )
    for start, end in pairwise(lengths_to_bounds(counts).tolist()):
        hashes[start:end].sort()
    distinct_idx = find_group_bounds(doc_idx, hashes)[:-1]
    return RaggedArray(
        hashes[distinct_idx], np.searchsorted(distinct_idx, lengths_to_bounds(counts))
    )


def compute_signatures(texts: DataFrame, settings: LSHForestSettings) -> DataFrame:
    """Compute each document's `labels` and `probe_depth`, and the `digest`, `checksum` and size of its shingle set.

    The checksum is the XOR of the shingle hashes, so individual shingles can be removed from it later.
    The probe simulates a document's least similar match: a subset containing only the threshold
    fraction of its shingles. `probe_depth` is the length of the longest prefix the two share in any tree.
    """
    shape = settings.trees, DEPTH
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 32, size=math.prod(shape), dtype=np.uint32
        )
        | 1
    )

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], settings.shingle_words)
            probe_digits, doc_digits = (
                digits.reshape(*shape, -1)
                for digits in _compute_minhash_digits(
                    sets, multipliers, settings.threshold
                )
            )
            labels = np.arange(settings.trees)[:, None]
            for digit in range(DEPTH):
                labels = labels << 8 | doc_digits[:, digit]
            spans = pairwise(sets.bounds.tolist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(sets.values[start:end])
                        for start, end in spans
                    ],
                    "checksum": np.bitwise_xor.reduceat(
                        sets.values, sets.bounds[:-1]
                    ).view(np.int64),
                    "n_shingles": sets.lengths,
                    "labels": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1) * settings.trees, labels.T.ravel()
                    ),
                    "probe_depth": np.logical_and.accumulate(
                        probe_digits == doc_digits, axis=1
                    )
                    .sum(axis=1)
                    .max(axis=0),
                }
            )

    set_fields = "digest binary, checksum bigint, n_shingles bigint"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"doc_id bigint, {set_fields}, labels array<bigint>, probe_depth bigint",
    )


def choose_prefix_depth(
    probes_by_depth: Mapping[int, int], settings: LSHForestSettings
) -> int:
    """Return the largest prefix depth at which the recall measured on the corpus's probes meets the target.

    A small corpus cannot measure a high recall reliably, so the expected recall must meet the target too.
    """
    required_hits = settings.target_recall * sum(probes_by_depth.values())
    hits = 0
    for depth in range(DEPTH, 1, -1):
        hits += probes_by_depth.get(depth, 0)
        if (
            hits >= required_hits
            and settings.expected_recall(depth) >= settings.target_recall
        ):
            return depth
    return 1


def find_candidate_leaves(signatures: DataFrame, depth: int) -> DataFrame:
    """Return the `doc_id` and trie `node` at `depth` for each leaf that may share its node with another leaf.

    Leaves are range-partitioned by label and id, which splits even a node that holds most of the
    corpus. After sorting, only adjacent leaves need to be compared. Leaves at a batch boundary are
    always kept because a matching neighbour may be in another batch.
    """

    def drop_singleton_leaves(batches: Batches) -> Batches:
        for batch in batches:
            nodes = batch["label"].to_numpy() >> 8 * (DEPTH - depth)
            same_node = np.ones(len(nodes) + 1, bool)
            same_node[1:-1] = nodes[1:] == nodes[:-1]
            yield pa.record_batch({"doc_id": batch["doc_id"], "node": nodes}).filter(
                same_node[:-1] | same_node[1:]
            )

    leaves = signatures.select(explode("labels").alias("label"), "doc_id")
    sorted_leaves = leaves.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label"
    )
    return sorted_leaves.mapInArrow(drop_singleton_leaves, "doc_id bigint, node bigint")


def _compute_minhash_digits(
    sets: RaggedArray, multipliers: np.ndarray, probe_fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-byte MinHash digits for the probes and the full documents, each shaped (n_hashes, n_docs)."""
    odd_hashes = sets.values.astype(np.uint32) | 1
    probe_ends = sets.bounds[:-1] + np.ceil(sets.lengths * probe_fraction).astype(
        np.int64
    )
    segment_starts = np.column_stack([sets.bounds[:-1], probe_ends]).ravel()
    permuted = np.zeros(len(odd_hashes) + 1, np.uint32)
    minima = np.empty((len(multipliers), len(segment_starts)), np.uint32)
    for multiplier, row in zip(multipliers, minima):
        np.multiply(odd_hashes, multiplier, out=permuted[:-1])
        np.minimum.reduceat(
            permuted[: max(len(odd_hashes), segment_starts[-1] + 1)],
            segment_starts,
            out=row,
        )
    probe_minima = minima[:, ::2]
    remainder_minima = minima[:, 1::2]
    doc_minima = np.where(
        probe_ends < sets.bounds[1:],
        np.minimum(probe_minima, remainder_minima),
        probe_minima,
    )
    return mix64(probe_minima).astype(np.uint8), mix64(doc_minima).astype(np.uint8)
