"""Shared candidate generation and matching pipeline for the substring deduplication operators.

A text is a sequence of symbols, and a *window* is a fixed number of consecutive symbols. An operator
selects shorter substrings, *anchors*, so that equal windows contain the same anchor at the same *lead*,
its offset from the window's start. A *piece* is a run of consecutive windows around one anchor, and
pieces with the same anchor form a *bucket*. All occurrences of a window therefore share a bucket,
where the operator's strategy compares them in a single task.

Most anchors are unique, so pieces are first shuffled as hashes and positions, and symbols are fetched
only for those in shared buckets. Two steps limit skew from frequently repeated passages: identical
pieces are aggregated down to one or two representatives, and a bucket with too many distinct pieces
is split by lead range, since the windows in a narrower range share a longer substring.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from pricewright.llm.arrays import (
    MAX_BATCH_BYTES,
    RaggedArray,
    to_binary_array,
    lengths_to_bounds,
    gather_ranges,
    merge_spans,
    split_batches,
    find_group_bounds,
    split_by_weight,
    rebatch_by_key,
)
from pricewright.llm.frames import (
    Batches,
    IntermediateTables,
    repartition_small_input,
    select_id_and_text_bytes,
    saved,
    unique_column_names,
    with_struct_fields,
)
from pricewright.operators.joins import join_skewed

BUCKET_PIECES = 4096
_RANGES_PER_SPLIT = 12

_ANCHOR_SCHEMA = "bucket bigint, content bigint, doc_id bigint, extent bigint"
_PIECE_SCHEMA = "start int, windows int, lead int, bucket bigint, pieces bigint, doc_id bigint, symbols binary"
_SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint, echoes array<int>"
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


@dataclass(frozen=True)
class DedupStrategy:
    """Operator-specific settings and callbacks for finding duplicate windows.

    - `symbols` encodes each text in a binary column as symbols of `symbol_bytes` bytes each.
    - `anchors` maps documents to batches built by `build_anchor_batch`.
    - `judge` maps complete buckets of pieces, with their `symbols`, to a `build_span_batch` of duplicate windows.
    - `within_documents` controls whether matches within the same document count as duplicates.
    - `keeps_first` controls whether the first occurrence of a window is kept.
    """

    window: int
    max_lead: int
    symbol_bytes: int
    within_documents: bool
    keeps_first: bool
    symbols: Callable[[pa.Array], RaggedArray]
    anchors: Callable[[pa.RecordBatch], Batches]
    judge: Callable[[pa.RecordBatch], pa.RecordBatch]


def build_anchor_batch(
    bucket: np.ndarray,
    content: np.ndarray,
    doc_id: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
    lead: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of pieces from anchor and content hashes. `start` and `lead` refer to a piece's first window."""
    # Packing three fields into one makes the largest shuffle a quarter smaller.
    extent = start.astype(np.int64) << 32 | windows.astype(np.int64) << 16 | lead
    columns = [bucket.view(np.int64), content.view(np.int64), doc_id, extent]
    return pa.record_batch(columns, names=["bucket", "content", "doc_id", "extent"])


def build_span_batch(
    pieces: pa.RecordBatch, piece_idx: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Build the symbol spans covered by windows, given in sorted order as piece indices and offsets in the piece."""
    run_bounds = find_group_bounds(piece_idx, offsets - np.arange(len(offsets)))
    run_pieces = pieces.select(["doc_id", "start", "echoes"]).take(
        piece_idx[run_bounds[:-1]]
    )
    start = run_pieces["start"].to_numpy() + offsets[run_bounds[:-1]]
    stop = start + np.diff(run_bounds) - 1 + window
    return pa.record_batch(
        {
            "doc_id": run_pieces["doc_id"],
            "start": start,
            "stop": stop,
            "echoes": run_pieces["echoes"],
        }
    )


def find_repeated_spans(
    docs: DataFrame, strategy: DedupStrategy, bucket_pieces: int
) -> DataFrame:
    """Return `doc_id` and `spans` for each document with duplicate windows. Spans are unsorted and may overlap."""
    texts = select_id_and_text_bytes(docs).filter(col("doc_id").isNotNull())

    def extract_anchors(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield from strategy.anchors(batch)

    with IntermediateTables() as tables:
        with IntermediateTables() as anchor_tables:
            anchors = anchor_tables.save(
                repartition_small_input(texts).mapInArrow(
                    extract_anchors, _ANCHOR_SCHEMA
                )
            )
            shared_buckets = anchor_tables.save(
                anchors.groupBy("bucket").count().filter("count > 1").select("bucket")
            )
            pieces = tables.save(
                _unpack_anchors(
                    join_skewed(
                        anchors,
                        shared_buckets,
                        ["bucket"],
                        "semi",
                        spread_by=["doc_id"],
                    )
                )
            )

        span_dfs, range_width = [], strategy.max_lead + 1
        while True:
            marked = _mark_duplicate_pieces(pieces, strategy, tables)
            stop = col("start") + col("windows") + (strategy.window - 1)
            span_dfs.append(
                marked.filter("is_copy").select(
                    "doc_id", "start", stop.alias("stop"), "echoes"
                )
            )

            candidates = _find_candidate_pieces(
                marked.filter("NOT is_copy").drop("is_copy", "content"),
                strategy,
                tables,
            )
            if "symbols" not in candidates.columns:
                candidates = _with_symbols(candidates, texts, strategy)
            candidates = tables.save(candidates)
            is_oversized = (col("pieces") > bucket_pieces) & lit(range_width > 1)
            span_dfs.append(_match_pieces(candidates.filter(~is_oversized), strategy))
            if candidates.filter(is_oversized).isEmpty():
                break
            range_width = math.ceil(range_width / _RANGES_PER_SPLIT)
            pieces = tables.save(
                _split_pieces(candidates.filter(is_oversized), strategy, range_width)
            )

        exploded = reduce(DataFrame.unionByName, span_dfs).withColumn(
            "echo", explode("echoes")
        )
        spans = collect_list(expr("struct(start + echo, stop + echo)")).cast(SPANS_TYPE)
        return saved(exploded.groupBy("doc_id").agg(spans.alias("spans")))


def with_spans_applied(
    docs: DataFrame, spans: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transform` to each document's `spans` (null if it has none) and add the resulting struct's fields."""
    id_col, spans_col = unique_column_names(docs, "owner", "spans")
    joined = docs.join(
        spans.toDF(id_col, spans_col), col("doc_id") == col(id_col), "left"
    )
    return with_struct_fields(joined, transform(col(spans_col).alias("spans"))).drop(
        id_col, spans_col
    )


def plan_span_removal(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each text's merged, sorted spans, a mask of the symbols to keep, and the text bounds after removal."""
    doc_idx, flat_spans = spans.value_parent_indices().to_numpy(), spans.flatten()
    # Leave a gap after each text so that spans of adjacent texts do not merge.
    doc_offsets = bounds + np.arange(len(bounds))
    starts, stops = (
        np.minimum(flat_spans.field(name).to_numpy(), np.diff(bounds)[doc_idx])
        for name in ("start", "stop")
    )
    starts, stops = merge_spans(
        *(
            (endpoints + doc_offsets[doc_idx])[starts < stops]
            for endpoints in (starts, stops)
        )
    )
    span_bounds = np.searchsorted(starts, doc_offsets)
    doc_idx = np.repeat(np.arange(len(spans)), np.diff(span_bounds))

    edges = np.concatenate(
        [[0], np.column_stack([starts - doc_idx, stops - doc_idx]).ravel(), bounds[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    merged = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_idx], stops - doc_offsets[doc_idx]], ["start", "stop"]
    )
    return (
        pa.ListArray.from_arrays(span_bounds, merged),
        keep_mask,
        bounds - lengths_to_bounds(stops - starts)[span_bounds],
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total number of symbols in `spans`, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )


def _unpack_anchors(anchors: DataFrame) -> DataFrame:
    """Unpack `extent` and initialize `echoes`, the offsets to all pieces sharing this one's result (0 for itself)."""
    fields = (
        "int(extent >> 32) AS start",
        "int(extent >> 16 & 65535) AS windows",
        "int(extent & 65535) AS lead",
    )
    return anchors.selectExpr(
        "bucket", "content", "doc_id", *fields, "array(0) AS echoes"
    )


def _occurrence_order(strategy: DedupStrategy) -> Column:
    """Return the sort key that orders the occurrences of a window."""
    return struct("doc_id", "start") if strategy.within_documents else col("doc_id")


def _mark_duplicate_pieces(
    pieces: DataFrame, strategy: DedupStrategy, tables: IntermediateTables
) -> DataFrame:
    """Add `is_copy`, which flags exact duplicates of an earlier piece that can skip matching.

    All their windows are duplicates, and they yield no match that the first occurrence does not. If the
    first occurrence must be removed too, the last is left unflagged so that the first has a piece to match.
    """
    sort_key = _occurrence_order(strategy)
    dedup_keys = ["bucket", "content"]
    first = col("first")
    last = col("last")
    stats = pieces.groupBy(dedup_keys).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("n"),
    )
    duplicate_groups = tables.save(
        stats.filter(col("n") > (1 if strategy.keeps_first else 2)).drop("n")
    )
    is_copy = (first < sort_key) & (lit(strategy.keeps_first) | (sort_key < last))
    joined = join_skewed(pieces, duplicate_groups, dedup_keys, spread_by=["doc_id"])
    return tables.save(
        joined.select(*pieces.columns, coalesce(is_copy, lit(False)).alias("is_copy"))
    )


def _find_candidate_pieces(
    pieces: DataFrame, strategy: DedupStrategy, tables: IntermediateTables
) -> DataFrame:
    """Return the pieces that could match another in their bucket, with the bucket size in the `pieces` column."""
    can_match = (
        F.count("*") > 1
        if strategy.within_documents
        else F.min("doc_id") < F.max("doc_id")
    )
    buckets = pieces.groupBy("bucket").agg(
        F.count("*").alias("pieces"), can_match.alias("several")
    )
    candidate_buckets = tables.save(buckets.filter("several").drop("several"))
    return join_skewed(
        pieces, candidate_buckets, ["bucket"], "inner", spread_by=["doc_id"]
    )


def _with_symbols(
    pieces: DataFrame, texts: DataFrame, strategy: DedupStrategy
) -> DataFrame:
    def extract_symbols(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            symbols = strategy.symbols(batch["text"])
            symbol_bytes = strategy.symbol_bytes
            requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            doc_idx = batch["wanted"].value_parent_indices().to_numpy()
            starts = symbols.bounds[doc_idx] + symbol_bytes * requested[
                "start"
            ].to_numpy().astype(np.int64)
            lengths = symbol_bytes * (
                requested["windows"].to_numpy() + (strategy.window - 1)
            )
            # A piece can be out of bounds only if this row shares its id with a longer text.
            in_bounds = starts + lengths <= symbols.bounds[doc_idx + 1]
            valid_pieces = requested.append_column(
                "doc_id", batch["doc_id"].take(doc_idx)
            ).filter(in_bounds)
            starts = starts[in_bounds]
            lengths = lengths[in_bounds]
            for first, last in split_by_weight(lengths, MAX_BATCH_BYTES):
                piece_symbols = gather_ranges(
                    symbols.values, starts[first:last], lengths[first:last]
                )
                yield valid_pieces[first:last].append_column(
                    "symbols", to_binary_array(piece_symbols)
                )

    # Sort by position: adjacent pieces overlap, so they compress much better in this order.
    sorted_pieces = sort_array(
        collect_set(struct("start", "windows", "lead", "bucket", "pieces"))
    )
    pieces_by_doc = pieces.groupBy("doc_id").agg(sorted_pieces.alias("wanted"))
    return (
        texts.join(pieces_by_doc, "doc_id")
        .mapInArrow(extract_symbols, _PIECE_SCHEMA)
        .withColumn("echoes", lit([0]))
    )


def _match_pieces(pieces: DataFrame, strategy: DedupStrategy) -> DataFrame:
    def match_buckets(batches: Batches) -> Batches:
        piece_bytes = strategy.symbol_bytes * (strategy.window + strategy.max_lead)
        for batch in rebatch_by_key(batches, "bucket"):
            bucket_bounds = find_group_bounds(batch["bucket"].to_numpy())
            for first, last in split_by_weight(
                np.diff(bucket_bounds) * piece_bytes, MAX_BATCH_BYTES
            ):
                yield strategy.judge(batch[bucket_bounds[first] : bucket_bounds[last]])

    partitioned = (
        pieces.drop("pieces").repartition("bucket").sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(match_buckets, _SPAN_SCHEMA)


def _collapse_identical_pieces(pieces: DataFrame) -> DataFrame:
    """Collapse a document's identical pieces into the first, with offsets in `echoes`. Splitting cannot separate them."""
    occurrences = pieces.withColumn("echo", explode("echoes")).withColumn(
        "at", col("start") + col("echo")
    )
    collapsed = occurrences.groupBy(
        "bucket", "doc_id", "windows", "lead", "symbols"
    ).agg(F.min("at").alias("start"), collect_set("at").alias("starts"))
    return collapsed.withColumn(
        "echoes", F.transform("starts", lambda position: position - col("start"))
    )


def _split_pieces(
    pieces: DataFrame, strategy: DedupStrategy, range_width: int
) -> DataFrame:
    """Split pieces into lead ranges of `range_width`. The substring shared by a range's windows is its new anchor."""

    def slice_symbols(offset: Column, count: Column | int) -> Column:
        return substring(
            "symbols", offset * strategy.symbol_bytes + 1, count * strategy.symbol_bytes
        )

    if not strategy.within_documents:
        pieces = _collapse_identical_pieces(pieces)
    lead = col("lead")
    last_lead = col("lead") - col("windows") + 1
    exploded = pieces.withColumn(
        "lowest",
        explode(sequence(last_lead - last_lead % range_width, lead, lit(range_width))),
    )
    range_min = col("lowest")
    range_max = least(col("lowest") + (range_width - 1), lit(strategy.max_lead))
    new_lead = least(lead, range_max)
    n_windows = new_lead - greatest(last_lead, range_min) + 1
    piece_symbols = slice_symbols(lead - new_lead, n_windows + (strategy.window - 1))
    return exploded.select(
        xxhash64(
            "bucket",
            range_min,
            slice_symbols(lead - range_min, strategy.window - (range_max - range_min)),
        ).alias("bucket"),
        xxhash64(piece_symbols, new_lead).alias("content"),
        "doc_id",
        (col("start") + lead - new_lead).alias("start"),
        n_windows.alias("windows"),
        new_lead.alias("lead"),
        piece_symbols.alias("symbols"),
        "echoes",
    )
