"""Prune large groups of near-duplicate candidates before pairwise comparison, without losing any matches.

Millions of pages with a common template or passage can land in the same trie nodes, and comparing them
all takes quadratic time. However, a document's *unique* shingles, which no other candidate has, never
contribute to an intersection. Counting them (`n_own`) in one aggregation identifies three cases:

- A document with too high a fraction of unique shingles cannot match any other, so it is not *linkable*.
- A document is `distant` if it would not even match one that differs from it only by an equal number of
  unique shingles. Two distant documents never match.
- Other documents that differ only in that way are *equivalent*. They match each other and are equally
  similar to any third document, so the first (`twin`) can represent the group, as with exact duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, expr

from pricewright.llm.arrays import split_batches
from pricewright.llm.frames import Batches, IntermediateTables
from pricewright.llm.lsh_forest import LSHForestSettings, build_shingle_sets
from pricewright.operators.joins import join_skewed


def filter_linkable_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    settings: LSHForestSettings,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the candidates that could match another document, with the `twin` and `distant` columns set.

    `texts` must cover all candidates. `twin` is the smallest id among equivalent documents, or the
    document's own id if it has no equivalents. `copies` becomes the total over the equivalent documents.
    """
    unique_stats = _summarize_unique_shingles(texts, settings.shingle_words)
    with_stats = candidates.join(unique_stats, "doc_id", "left").fillna(
        {"n_own": 0, "own_checksum": 0}
    )
    n_total = col("n_shingles")
    n_unique = col("n_own")
    derived_cols = {
        "shared": expr("checksum ^ own_checksum"),
        "distant": ~settings.reached(n_total - n_unique, n_total + n_unique),
    }
    linkable = intermediates.save(
        with_stats.filter(settings.reached(n_total - n_unique, n_total)).withColumns(
            derived_cols
        )
    )

    group_keys = ["hub", "shared", "n_shingles", "n_own"]
    groups = linkable.filter("NOT distant").groupBy(group_keys)
    representatives = groups.agg(
        F.min("doc_id").alias("twin"), F.sum("copies").alias("twin_copies")
    )
    merged_cols = {
        "twin": coalesce("twin", "doc_id"),
        "copies": coalesce("twin_copies", "copies"),
    }
    joined = join_skewed(
        linkable, representatives, group_keys, spread_by=["doc_id"]
    ).withColumns(merged_cols)
    return intermediates.save(joined.select(*candidates.columns, "twin"))


def merge_equivalent_members(members: DataFrame, linkable: DataFrame) -> DataFrame:
    """Merge duplicate groups with equivalent representatives, returning `doc_id`, `first` and `copies` per member."""
    representatives = (
        linkable.select("doc_id", "twin", "copies")
        .toDF("first", "twin", "twin_copies")
        .filter("twin_copies > 1")
    )
    return join_skewed(
        members, representatives, ["first"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        coalesce("twin", "first").alias("first"),
        coalesce("twin_copies", "copies").alias("copies"),
    )


def _summarize_unique_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count and checksum the shingles unique to each document. Frequent shingles are reduced before the shuffle."""

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), shingle_sets.lengths)
            yield pa.record_batch(
                {"holder": doc_ids, "shingle": shingle_sets.values.view(np.int64)}
            )

    by_shingle = texts.mapInArrow(
        explode_shingles, "holder bigint, shingle bigint"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("holder").alias("doc_id"), F.max("holder").alias("last")
    ).filter("doc_id = last")
    return unique_shingles.groupBy("doc_id").agg(
        count("*").alias("n_own"), bit_xor("shingle").alias("own_checksum")
    )
