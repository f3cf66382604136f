"""Build a positional inverted index of a corpus and run phrase and proximity searches against it.

The index is a document-partitioned table: the corpus is split into *segments* of a few megabytes,
and each row holds the posting list of one term in one segment. As a result, indexing needs no shuffle,
posting lists are bounded by segment size even for frequent terms, and segments are searched independently.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    length,
    lit,
    posexplode,
    xxhash64,
)

from pricewright.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_bounds,
    bytes_of,
    gather_ranges,
    find_words,
    merge_spans,
    split_batches,
    split_by_weight,
    ragged_indices,
)
from pricewright.llm.frames import (
    Batches,
    IntermediateTables,
    repartition_small_input,
    select_id_and_text_bytes,
    require,
    saved,
    sum_weights_by_slice,
    text_bytes,
    with_offsets,
)

PHRASE_WORDS = 10
SEGMENT_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 2 << 20

# Sentinel term that cannot occur in any text. Its row stores the segment's document ids and boundaries.
_DOCUMENT_LIST_TERM = ""
_INDEX_SCHEMA = (
    "segment bigint, term string, positions array<int>, doc_ids array<bigint>"
)
_MATCH_SCHEMA = "segment bigint, entry bigint, doc_id bigint, item_id string, start bigint, stop bigint, exact boolean"
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])
_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_MASK = (1 << 32) - 1


class Phrases(NamedTuple):
    """The phrases of a set of items, stored as rows of `vocabulary` indices padded with -1."""

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class Postings(NamedTuple):
    """A segment's posting lists as one sorted array of keys: term id (high 32 bits) and position (low 32 bits)."""

    keys: np.ndarray
    bounds: np.ndarray

    def distance_to_next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence: 0 if at the given position, over 2**31 if none."""
        search_keys = terms << 32 | positions
        return self.keys[np.searchsorted(self.keys, search_keys)] - search_keys


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the posting lists for all documents. The result can be saved as a table and searched repeatedly.

    Each input row is a separate entry, even if its id is null or duplicated. Documents are never split, so a
    very long document produces an oversized segment. Null and empty texts become entries with no terms.
    """
    require(segment_bytes >= 1, "segment_bytes must be at least 1")

    def index_partition(batches: Batches) -> Batches:
        for segment, batch in enumerate(
            split_batches(batches, segment_bytes), TaskContext.get().partitionId() << 32
        ):
            vocabulary, words = _extract_terms(batch["text"])
            positions_by_term = (
                np.sort(words.values << 32 | np.arange(len(words.values)))
                & _POSITION_MASK
            )
            lengths = np.concatenate([[len(words.bounds)], np.bincount(words.values)])
            positions = np.concatenate([words.bounds, positions_by_term]).astype(
                np.int32
            )
            id_bounds = np.concatenate([[0], np.full(len(lengths), len(batch))])
            yield pa.record_batch(
                {
                    "segment": np.full(len(lengths), segment),
                    "term": pa.concat_arrays(
                        [pa.array([_DOCUMENT_LIST_TERM]), vocabulary]
                    ),
                    "positions": pa.ListArray.from_arrays(
                        lengths_to_bounds(lengths), positions
                    ),
                    "doc_ids": pa.ListArray.from_arrays(id_bounds, batch["doc_id"]),
                }
            )

    return repartition_small_input(select_id_and_text_bytes(docs)).mapInArrow(
        index_partition, _INDEX_SCHEMA
    )


def get_index_entries(index: DataFrame) -> DataFrame:
    """Return `segment`, `entry`, `doc_id` and `n_words` for each indexed row."""
    doc_lists = index.filter(col("term") == _DOCUMENT_LIST_TERM)
    entries = doc_lists.select(
        "segment", "positions", posexplode("doc_ids").alias("entry", "doc_id")
    )
    n_words = get("positions", col("entry") + 1) - get("positions", "entry")
    return entries.select(
        "segment",
        col("entry").cast("bigint"),
        "doc_id",
        n_words.cast("bigint").alias("n_words"),
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    phrase_words: int = PHRASE_WORDS,
    slop: int = 0,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for phrases from `items`, which must have `item_id` and `text` columns.

    An item's phrases are its n-grams of `phrase_words` terms. A shorter item is a single phrase, and an item with
    no terms has none. A phrase matches if its terms occur in order with at most `slop` intervening words
    in total. Each output row has the document's `segment`, `entry` and `doc_id`, the `item_id` as a string,
    and the word span [`start`, `stop`) covered by that item's overlapping or adjacent matches. Exact and
    proximity matches are merged separately and distinguished by `exact`.

    Items are broadcast in blocks of at most `item_block_bytes` plus one item, and each block reads only
    the posting lists for its own terms. Items with a null or duplicate id are searched like any other.
    """
    require(
        phrase_words >= 1 and slop >= 0 and item_block_bytes >= 1,
        "a search setting is out of range",
    )
    sized_items = items.select(
        col("item_id").cast("string").alias("item_id"), text_bytes()
    ).withColumns(
        {
            "everything": lit(0),
            "draw": xxhash64("item_id", "text"),
            "size": length("text") + 1,
        }
    )
    slice_totals = sum_weights_by_slice(sized_items, "everything", "draw", "size")
    with IntermediateTables() as intermediates:
        items_with_offsets = with_offsets(
            sized_items, slice_totals, "everything", ["draw"], "size", "offset"
        )
        item_blocks = intermediates.save(
            items_with_offsets.select(
                "item_id", "text", expr(f"offset div {item_block_bytes} AS block")
            )
        )
        block_ids = range(1 + (item_blocks.agg(F.max("block")).first()[0] or 0))
        phrases_by_block = (
            _extract_phrases(
                item_blocks.filter(col("block") == block_id).toArrow(), phrase_words
            )
            for block_id in block_ids
        )
        return reduce(
            DataFrame.union,
            (_search(index, phrases, slop) for phrases in phrases_by_block),
        )


def _extract_terms(column: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize the texts and return the vocabulary along with each text's term ids."""
    texts = bytes_of(column)
    words = find_words(texts, _IS_TERM_BYTE)
    term_bytes = _LOWER_CASE.take(texts.values[_IS_TERM_BYTE.take(texts.values)])
    encoded = to_binary_array(
        RaggedArray(term_bytes, lengths_to_bounds(words.stops - words.starts))
    ).dictionary_encode()
    return encoded.dictionary.view(pa.string()), RaggedArray(
        encoded.indices.to_numpy().astype(np.int64), words.bounds
    )


def _extract_phrases(items: pa.Table, phrase_words: int) -> Phrases:
    vocabulary, words = _extract_terms(items["text"].combine_chunks())
    item_idx, start = ragged_indices(
        np.maximum(words.lengths - phrase_words + 1, words.lengths > 0)
    )
    positions = (words.bounds[item_idx] + start)[:, None] + np.arange(phrase_words)
    terms = np.where(
        positions < words.bounds[item_idx + 1, None],
        words.values.take(positions, mode="clip"),
        -1,
    )
    unique_phrases = np.unique(
        np.column_stack([item_idx, terms]).astype(np.int32), axis=0
    )
    return Phrases(
        vocabulary,
        unique_phrases[:, 1:],
        unique_phrases[:, 0],
        items["item_id"].combine_chunks(),
    )


def _search(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    spark = index.sparkSession
    terms = pa.table(
        {
            "term": pa.concat_arrays(
                [pa.array([_DOCUMENT_LIST_TERM]), phrases.vocabulary]
            )
        }
    )
    term_lookup = spark.createDataFrame(
        terms.append_column("term_no", pa.array(np.arange(len(terms)) - 1))
    )
    broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))

    def search_group(posting_lists: pa.Table) -> pa.Table:
        return _search_segment(
            posting_lists.sort_by("term_no"), Phrases(*broadcast_phrases.value), slop
        )

    try:
        filtered_index = index.join(broadcast(term_lookup), "term").drop("term")
        return saved(
            filtered_index.groupBy("segment").applyInArrow(search_group, _MATCH_SCHEMA)
        )
    finally:
        broadcast_phrases.destroy()


def _search_segment(posting_lists: pa.Table, phrases: Phrases, slop: int) -> pa.Table:
    doc_bounds = posting_lists["positions"][0].values.to_numpy().astype(np.int64)
    doc_ids = posting_lists["doc_ids"][0].values
    positions = posting_lists["positions"][1:].combine_chunks()
    term_ids = np.repeat(
        posting_lists["term_no"][1:].to_numpy(),
        pc.list_value_length(positions).to_numpy(),
    )
    keys = np.append(
        term_ids << 32 | positions.flatten().to_numpy(), np.iinfo(np.int64).max
    )
    postings = Postings(
        keys, np.searchsorted(keys, np.arange(len(phrases.vocabulary) + 1) << 32)
    )

    # Merge spans on a packed key of item, match type and position. A gap after each document keeps its spans separate.
    starts = stops = np.zeros(0, np.int64)
    for phrase_idx, start in _find_candidates(postings, phrases.terms, slop):
        terms = phrases.terms[phrase_idx].astype(np.int64)
        stop = _find_match_ends(postings, terms, start)
        entry = np.searchsorted(doc_bounds, start, side="right") - 1
        extra_words = stop - start - (terms >= 0).sum(axis=1)
        is_match = (extra_words <= slop) & (stop <= doc_bounds[entry + 1])
        key_offset = (
            (2 * phrases.items[phrase_idx].astype(np.int64) + (extra_words == 0)) << 32
        ) + entry
        start = (key_offset + start)[is_match]
        stop = (key_offset + stop)[is_match]
        starts, stops = merge_spans(np.append(starts, start), np.append(stops, stop))

    doc_offsets = doc_bounds + np.arange(len(doc_bounds))
    entry = np.searchsorted(doc_offsets, starts & _POSITION_MASK, side="right") - 1
    return pa.table(
        {
            "segment": np.full(len(entry), posting_lists["segment"][0].as_py()),
            "entry": entry,
            "doc_id": doc_ids.take(entry),
            "item_id": phrases.item_ids.take(starts >> 33),
            "start": (starts & _POSITION_MASK) - doc_offsets[entry],
            "stop": (stops & _POSITION_MASK) - doc_offsets[entry],
            "exact": (starts >> 32) % 2 == 1,
        }
    )


def _find_candidates(
    postings: Postings, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase indices and start positions where every term occurs at its offset or up to `slop` words later.

    Start positions come from the posting list of the phrase's rarest term, shifted by its offset, and are
    intersected with the remaining lists in ascending order of term frequency.
    """
    # The padding value -1 indexes the appended length, so padding sorts after all real terms.
    list_lengths = np.append(np.diff(postings.bounds), len(postings.keys))
    candidate_phrases = np.flatnonzero((list_lengths > 0)[terms].all(axis=1))
    terms = terms[candidate_phrases].astype(np.int64)
    offsets = np.argsort(list_lengths[terms], axis=1, kind="stable")
    terms_by_frequency = np.take_along_axis(terms, offsets, axis=1)

    for batch_start, batch_stop in split_by_weight(
        list_lengths[terms_by_frequency[:, 0]] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        rarest_terms = terms_by_frequency[batch_start:batch_stop, 0]
        positions = (
            gather_ranges(
                postings.keys, postings.bounds[rarest_terms], list_lengths[rarest_terms]
            ).values
            & _POSITION_MASK
        )
        phrase_idx = np.repeat(
            np.arange(batch_start, batch_stop), list_lengths[rarest_terms] * (slop + 1)
        )
        start = (positions[:, None] - np.arange(slop + 1)).ravel() - offsets[
            phrase_idx, 0
        ]
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for rank in range(1, terms.shape[1]):
            term = terms_by_frequency[phrase_idx, rank]
            is_candidate = (term < 0) | (
                postings.distance_to_next(term, start + offsets[phrase_idx, rank])
                <= slop
            )
            phrase_idx = phrase_idx[is_candidate]
            start = start[is_candidate]
        first_term_matches = postings.distance_to_next(terms[phrase_idx, 0], start) == 0
        yield candidate_phrases[phrase_idx[first_term_matches]], start[
            first_term_matches
        ]


def _find_match_ends(
    postings: Postings, terms: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return each phrase's earliest exclusive end position, or a position past all documents if a term is missing."""
    stop = start
    for term in terms.T:
        next_stop = (
            stop + np.minimum(postings.distance_to_next(term, stop), _POSITION_MASK) + 1
        )
        stop = np.where(term < 0, stop, np.minimum(next_stop, _POSITION_MASK >> 1))
    return stop
