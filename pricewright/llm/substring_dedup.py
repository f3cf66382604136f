"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every residue modulo its
period. For any two occurrences of a passage, there is therefore an offset smaller than the period at
which both fall on a cover position. Only the short n-grams starting at these positions are hashed,
about a fifth of the total, yet any two occurrences of a window share one of these anchors at the same
lead (offset in the window). Anchor matches are then extended to the left and right.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.llm.arrays import (
    RaggedArray,
    RollingHash,
    to_binary_array,
    bytes_of,
    find_words,
    mix64,
    find_group_bounds,
    ragged_indices,
    hash_column_words,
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

MIN_WORDS = 50
# During match extension, each word is represented by this many bytes of its hash.
_WORD_BYTES = 6
_MAX_PERIOD = 1024


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose differences cover every residue modulo the period. The default is a perfect difference set."""

    period: int = 31
    residues: Collection[int] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        require(
            1 <= self.period <= _MAX_PERIOD,
            f"the period must be from 1 to {_MAX_PERIOD}",
        )
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        require(
            len(differences) == self.period,
            f"{self.residues} is no difference cover modulo {self.period}",
        )

    def covers(self, positions: np.ndarray) -> np.ndarray:
        covered = np.zeros(self.period, bool)
        covered[[residue % self.period for residue in self.residues]] = True
        return covered[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    cover: DifferenceCover = DifferenceCover(),
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """Deduplicate passages, adding `n_words`, `removed` (the maximal removed word ranges) and `kept_text`.

    A word is removed if it is part of a run of `min_words` words that also occurs in a document with a
    smaller id. Words are compared exactly, whitespace is ignored, and all matches are found in the original
    input. `kept_text` omits each removed word and its trailing whitespace, and is otherwise unchanged.

    Nothing is removed from null, empty or shorter texts, or for repeats within a single document. Rows
    that share an id count as one document, so they must have the same text and all get the same result.
    Rows with a null id cannot be ordered, so they are excluded from matching and left intact. `cover` and
    `bucket_pieces` affect only how the work is partitioned.
    """
    require(
        cover.period <= min_words, "the period of the cover must not exceed min_words"
    )
    strategy = DedupStrategy(
        window=min_words,
        max_lead=cover.period - 1,
        symbol_bytes=_WORD_BYTES,
        within_documents=False,
        keeps_first=True,
        symbols=_encode_word_symbols,
        anchors=partial(_extract_cover_pieces, window=min_words, cover=cover),
        judge=partial(_extend_matches, window=min_words, reach=cover.period - 1),
    )
    spans = find_repeated_spans(docs, strategy, bucket_pieces)
    schema = f"n_words bigint, removed {SPANS_TYPE}, kept_text string"
    return with_spans_applied(docs, spans, partial(computed, _remove_spans, schema))


def _extract_cover_pieces(
    docs: pa.RecordBatch, window: int, cover: DifferenceCover
) -> Batches:
    """Extract one piece per anchor at a cover position, spanning all windows that contain the anchor."""
    words = hash_column_words(docs["text"])
    max_lead = cover.period - 1
    doc_idx, positions = ragged_indices(words.lengths)
    on_cover = cover.covers(positions)
    doc_idx, positions = doc_idx[on_cover], positions[on_cover]
    first, last = np.maximum(positions - max_lead, 0), np.minimum(
        positions, words.lengths[doc_idx] - window
    )
    doc_idx, positions, first, last = (
        values[first <= last] for values in (doc_idx, positions, first, last)
    )

    hashes = RollingHash(words.values)
    doc_offsets = words.bounds[doc_idx]
    yield build_anchor_batch(
        bucket=hashes.between(
            doc_offsets + positions, doc_offsets + positions + window - max_lead
        ),
        content=hashes.between(doc_offsets + first, doc_offsets + last + window)
        ^ mix64(positions - first),
        doc_id=docs["doc_id"].to_numpy()[doc_idx],
        start=first,
        windows=last - first + 1,
        lead=positions - first,
    )


def _extend_matches(pieces: pa.RecordBatch, window: int, reach: int) -> pa.RecordBatch:
    """Extend all anchor matches at once, without pairwise comparisons.

    Prefix hashes are computed outwards from the anchor, word by word, and stay equal while pieces agree.
    Two pieces match at a given lead if they agree that far to the left and over the rest of the window
    to the right.
    """
    symbols = bytes_of(pieces["symbols"])
    piece_leads = pieces["lead"].to_numpy()
    words = np.zeros((len(symbols.values) // _WORD_BYTES, 8), np.uint8)
    words[:, :_WORD_BYTES] = symbols.values.reshape(-1, _WORD_BYTES)
    words = words.view("<u8").ravel()
    anchor_starts = symbols.bounds[:-1] // _WORD_BYTES + piece_leads

    # Hashes past a piece's boundary include unrelated words, but none of its windows uses them.
    left_hashes, right_hashes = np.zeros((2, reach + 1, len(pieces)), np.uint64)
    left_hashes[0] = pieces["bucket"].to_numpy().view(np.uint64)
    for distance in range(reach):
        left_hashes[distance + 1] = mix64(
            left_hashes[distance]
            ^ words.take(anchor_starts - 1 - distance, mode="clip")
        )
        right_hashes[distance + 1] = mix64(
            right_hashes[distance]
            ^ words.take(anchor_starts + window - reach + distance, mode="clip")
        )

    piece_idx, offsets = ragged_indices(pieces["windows"].to_numpy())
    window_leads = piece_leads[piece_idx] - offsets
    window_hashes = (
        mix64(left_hashes[window_leads, piece_idx])
        + right_hashes[reach - window_leads, piece_idx]
    )
    order = np.argsort(window_hashes)
    group_bounds = find_group_bounds(window_hashes[order])
    doc_ids = pieces["doc_id"].to_numpy()[piece_idx[order]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
    duplicate_idx = np.sort(order[doc_ids > min_doc_ids])
    return build_span_batch(
        pieces, piece_idx[duplicate_idx], offsets[duplicate_idx], window
    )


def _encode_word_symbols(texts: pa.Array) -> RaggedArray:
    words = hash_column_words(texts)
    return RaggedArray(
        words.values.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES].ravel(),
        words.bounds * _WORD_BYTES,
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        texts = bytes_of(batch["text"])
        words = find_words(texts)
        removed = plan_span_removal(batch["spans"], words.bounds)[0]

        doc_idx, spans = removed.value_parent_indices().to_numpy(), removed.flatten()
        word_starts = np.append(words.starts, len(texts.values))
        endpoints = (
            word_starts[words.bounds[doc_idx] + spans.field(name).to_numpy()]
            for name in ("start", "stop")
        )
        byte_offsets = [
            np.minimum(endpoint, texts.bounds[doc_idx + 1]) - texts.bounds[doc_idx]
            for endpoint in endpoints
        ]
        byte_spans = pa.ListArray.from_arrays(
            removed.offsets, pa.StructArray.from_arrays(byte_offsets, ["start", "stop"])
        )
        _, keep_mask, kept_bounds = plan_span_removal(byte_spans, texts.bounds)

        kept_text = to_binary_array(
            RaggedArray(texts.values[keep_mask], kept_bounds)
        ).view(pa.string())
        yield pa.record_batch(
            {
                "n_words": np.diff(words.bounds),
                "removed": removed,
                "kept_text": kept_text,
            }
        )
