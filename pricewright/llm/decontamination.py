"""Detect and remove training documents that contain benchmark passages, using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    sort_array,
    struct,
    xxhash64,
)

from pricewright.llm.frames import (
    IntermediateTables,
    saved,
    unique_column_names,
    text_or_empty,
)
from pricewright.llm.phrase_index import (
    PHRASE_WORDS,
    build_index,
    find_phrases,
    get_index_entries,
)


def measure_contamination(
    docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, slop: int = 0
) -> DataFrame:
    """Measure benchmark overlap, returning `doc_id`, `n_words`, `n_hit` and `item_ids` for each row of `docs`.

    `n_hit` counts the words covered by any match from `find_phrases`, and `item_ids` lists the distinct
    matching items, sorted as strings. An item with a null id contributes to `n_hit` but is not listed.

    Each row is evaluated independently, even with a null or duplicate id, and other columns are ignored.
    Null and empty texts have no words. If `items` is empty, there are no matches.
    """
    with IntermediateTables() as intermediates:
        index = intermediates.save(build_index(docs))
        matches = find_phrases(index, items, phrase_words, slop)
        spans = sort_array(collect_set(struct("start", "stop")))
        hits = matches.groupBy("segment", "entry").agg(
            _count_covered_words(spans).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        report = (
            get_index_entries(index)
            .join(hits, ["segment", "entry"], "left")
            .fillna({"n_hit": 0})
        )
        return saved(
            report.select(
                "doc_id",
                "n_words",
                "n_hit",
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows in which `measure_contamination` would find a match, leaving the rest unchanged."""
    # Key the index by a hash of id and text so that a clean row is kept even if a contaminated row shares its (possibly null) id.
    row_key = xxhash64("doc_id", text_or_empty())
    with IntermediateTables() as intermediates:
        index = intermediates.save(
            build_index(docs.select(row_key.alias("doc_id"), "text"))
        )
        contaminated_keys = (
            find_phrases(index, items, phrase_words, slop).select("doc_id").distinct()
        )
    [key_col] = unique_column_names(docs, "hit")
    return docs.join(contaminated_keys.toDF(key_col), row_key == col(key_col), "anti")


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        n_new_words = max_stop - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + n_new_words).alias("words"), max_stop.alias("reach")
        )

    initial_value = expr("named_struct('words', 0L, 'reach', 0L)")
    return aggregate(sorted_spans, initial_value, add_span)["words"]
