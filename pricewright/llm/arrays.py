"""Array helpers for executor-side code: size-bounded batching, word tokenization and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_BATCH_BYTES = 1 << 20
# Lookup table of word bytes: all except space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_HASH_BASE = 0x9E3779B97F4A7C13
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class RaggedArray(NamedTuple):
    """Variable-length sequences in a flat array: sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch of texts; text `i` contains words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


class RollingHash:
    """Constant-time, position-independent hashing of contiguous ranges of well-mixed 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(values) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._unshift[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values using the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= factor
    bits ^= bits >> 31
    return bits


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position in that sequence, given the sequence lengths."""
    sequence_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_indices,
        np.arange(len(sequence_indices)) - lengths_to_bounds(lengths)[sequence_indices],
    )


def find_group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundaries of groups of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > stops[:-1]
    return starts[gaps[:-1]], stops[gaps[1:]]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Partition `weights` into index ranges that each sum to less than `limit`, excluding their last element."""
    return pairwise(
        find_group_bounds(lengths_to_bounds(weights)[:-1] // limit).tolist()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each, to bound a task's working memory."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that rows with equal keys are always in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            find_group_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        )
        if last_group_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def bytes_of(column: pa.Array) -> RaggedArray:
    """Return a binary column as a ragged array of bytes. The column must not contain nulls."""
    large_column = column.cast(pa.large_binary())
    _, offsets, data = large_column.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_column) + 1, 8 * large_column.offset
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(texts: RaggedArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(texts.values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(texts.bounds) - 1, buffers
    ).cast(pa.binary())


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Copy the given ranges of `values` into a ragged array."""
    bounds = lengths_to_bounds(lengths)
    return RaggedArray(
        values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds
    )


def find_words(texts: RaggedArray, is_word_byte: np.ndarray = NOT_SPACE) -> WordSpans:
    """Find the maximal runs of word bytes within each text."""
    in_word = np.zeros(len(texts.values) + 2, bool)
    in_word[1:-1] = is_word_byte.take(texts.values)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    return WordSpans(
        starts,
        np.flatnonzero(in_word[:-1] & ~continues_word),
        np.searchsorted(starts, texts.bounds),
    )


def hash_words(texts: RaggedArray, words: WordSpans) -> RaggedArray:
    """Hash the words of each text, processing eight bytes at a time."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))
    lengths = words.stops - words.starts
    hashes = lengths.astype(np.uint64) * _HASH_BASE
    pending = np.arange(len(lengths))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_windows[words.starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            padded[words.starts[word_index] : words.stops[word_index]]
        )
    return RaggedArray(hashes, words.bounds)


def hash_column_words(column: pa.Array) -> RaggedArray:
    """Hash the whitespace-separated words of each text in a binary column."""
    texts = bytes_of(column)
    return hash_words(texts, find_words(texts))
