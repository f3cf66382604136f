"""Byte-level substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

A position's LPF is its longest match that starts earlier in the corpus, which is ordered by
`doc_id`. In suffix order, that match is with the nearest preceding or following suffix that has a
smaller position (Crochemore and Ilie, 2008). A long enough factor identifies a duplicate, and its
source suffix identifies an earlier occurrence.

The full suffix array is never materialized. Each suffix is bucketed by its minimizer, the
half-length substring of its first `min_bytes` bytes with the lowest hash. Suffixes that share those
bytes land in the same bucket, so sorting each bucket separately finds every long enough factor, and
buckets with a single suffix need no sorting at all.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from pricewright.llm.arrays import (
    RaggedArray,
    RollingHash,
    to_binary_array,
    bytes_of,
    mix64,
    find_group_bounds,
    ragged_indices,
)
from pricewright.llm.frames import Batches, computed, require
from pricewright.llm.repeats import (
    BUCKET_PIECES,
    SPANS_TYPE,
    DedupStrategy,
    build_anchor_batch,
    plan_span_removal,
    find_repeated_spans,
    build_span_batch,
    with_spans_applied,
)

MIN_BYTES = 200
# Minimizers are computed in slabs of this many positions so that the data fits in the CPU cache.
_SLAB_SIZE = 1 << 16
_POSITION_BITS = 17
_BYTE_HASHES = mix64(np.arange(1, 257))


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Add `removed`, the maximal byte ranges covered by duplicate substrings, and `kept`, the remaining bytes.

    A substring of `min_bytes` UTF-8 bytes is removed if it also occurs earlier in the same document or
    in one with a smaller id. If `keep_first` is false, it is removed if it occurs anywhere else. Matches
    may overlap, never cross document boundaries, and are all found in the original input. `kept` is
    binary because a removal may split a multi-byte character.

    Nothing is removed from null, empty or shorter texts. Rows that share an id count as one document, so
    they must have the same text and all get the same result. Rows with a null id cannot be ordered, so they
    are excluded from matching and left intact. `bucket_pieces` affects only how the work is partitioned.
    """
    require(
        2 <= min_bytes < _SLAB_SIZE, f"min_bytes must be from 2 to {_SLAB_SIZE - 1}"
    )
    anchor_length = min_bytes // 2
    strategy = DedupStrategy(
        window=min_bytes,
        max_lead=min_bytes - anchor_length,
        symbol_bytes=1,
        within_documents=True,
        keeps_first=keep_first,
        symbols=bytes_of,
        anchors=partial(
            _extract_minimizer_pieces, window=min_bytes, anchor=anchor_length
        ),
        judge=partial(_find_repeated_suffixes, window=min_bytes, keep_first=keep_first),
    )
    spans = find_repeated_spans(docs, strategy, bucket_pieces)
    return with_spans_applied(
        docs,
        spans,
        partial(computed, _remove_spans, f"removed {SPANS_TYPE}, kept binary"),
    )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source rank of each suffix's longest previous factor, in suffix order.

    `lcp[i]` is the length of the longest common prefix of suffixes `i` and `i + 1` in `suffix_array`.
    Factors shorter than `at_least` are skipped and reported with length 0 and source -1.
    """
    prev_lengths, prev_ranks = _find_previous_smaller(suffix_array, lcp, at_least)
    next_lengths, next_ranks_from_end = (
        result[::-1]
        for result in _find_previous_smaller(suffix_array[::-1], lcp[::-1], at_least)
    )
    lengths = np.maximum(prev_lengths, next_lengths)
    sources = np.where(
        prev_lengths >= next_lengths,
        prev_ranks,
        len(suffix_array) - 1 - next_ranks_from_end,
    )
    return lengths, np.where(lengths > 0, sources, -1)


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP with each previous smaller position, and that position's rank, by vectorized pointer jumping."""
    prev_ranks = np.arange(len(suffix_array)) - 1
    lengths = np.concatenate([[0], lcp])
    active = np.arange(len(suffix_array))
    while len(active):
        active = active[lengths[active] >= at_least]
        active = active[suffix_array[prev_ranks[active]] >= suffix_array[active]]
        skipped = prev_ranks[active]
        lengths[active], prev_ranks[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            prev_ranks[skipped],
        )
    return np.where(lengths >= at_least, lengths, 0), prev_ranks


def _find_repeated_suffixes(
    pieces: pa.RecordBatch, window: int, keep_first: bool
) -> pa.RecordBatch:
    texts = bytes_of(pieces["symbols"])
    piece_idx, offsets = ragged_indices(pieces["windows"].to_numpy())
    doc_ranks = np.unique(pieces["doc_id"].to_numpy(), return_inverse=True)[1]
    positions = (doc_ranks << 32 | pieces["start"].to_numpy())[piece_idx] + offsets

    suffixes = sliding_window_view(texts.values, window)[
        texts.bounds[piece_idx] + offsets
    ]
    order = np.argsort(suffixes.view(f"S{window}").ravel(), kind="stable")
    suffixes = suffixes[order]
    mismatches = np.ones((len(order) - 1, window + 1), bool)
    np.not_equal(suffixes[:-1], suffixes[1:], out=mismatches[:, :window])
    lengths, sources = longest_previous_factors(
        positions[order], mismatches.argmax(axis=1), at_least=window
    )

    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[lengths > 0]] = True
    if not keep_first:
        # The first occurrence is the only earlier match for the second, so it always appears in `sources`.
        is_duplicate[order[sources[lengths > 0]]] = True
    return build_span_batch(
        pieces, piece_idx[is_duplicate], offsets[is_duplicate], window
    )


def _extract_minimizer_pieces(
    docs: pa.RecordBatch, window: int, anchor: int
) -> Batches:
    """Group consecutive windows with the same minimizer into pieces, using the leftmost minimizer on ties."""
    texts = bytes_of(docs["text"])
    doc_ids = docs["doc_id"].to_numpy()
    for slab_start in range(0, len(texts.values) - window + 1, _SLAB_SIZE):
        hashes = RollingHash(
            _BYTE_HASHES.take(
                texts.values[slab_start : slab_start + _SLAB_SIZE + window - 1]
            )
        )
        anchor_hashes = hashes.between(slice(None, -anchor), slice(anchor, None))
        packed_keys = anchor_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(anchor_hashes), dtype=np.uint64
        )
        minimizer_idx = _sliding_minimum(packed_keys, window - anchor + 1).view(
            np.int64
        ) & ((1 << _POSITION_BITS) - 1)

        # Also split runs where windows start or stop crossing a document boundary.
        doc_splits = (
            np.concatenate([texts.bounds, texts.bounds - window + 1]) - slab_start
        )
        run_bounds = np.union1d(
            find_group_bounds(minimizer_idx), doc_splits.clip(0, len(minimizer_idx))
        )
        doc_idx = (
            np.searchsorted(texts.bounds, slab_start + run_bounds[:-1], side="right")
            - 1
        )
        in_bounds = slab_start + run_bounds[:-1] + window <= texts.bounds[doc_idx + 1]
        run_starts = run_bounds[:-1][in_bounds]
        n_windows = np.diff(run_bounds)[in_bounds]
        doc_idx = doc_idx[in_bounds]
        yield build_anchor_batch(
            bucket=anchor_hashes[minimizer_idx[run_starts]],
            content=hashes.between(run_starts, run_starts + n_windows + window - 1),
            doc_id=doc_ids[doc_idx],
            start=slab_start + run_starts - texts.bounds[doc_idx],
            windows=n_windows,
            lead=minimizer_idx[run_starts] - run_starts,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        texts = bytes_of(batch["text"])
        removed, keep_mask, kept_bounds = plan_span_removal(
            batch["spans"], texts.bounds
        )
        yield pa.record_batch(
            {
                "removed": removed,
                "kept": to_binary_array(
                    RaggedArray(texts.values[keep_mask], kept_bounds)
                ),
            }
        )
