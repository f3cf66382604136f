"""Tests for phrase search and decontamination, using a brute-force scan as the reference."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from pricewright.llm.decontamination import measure_contamination, remove_contaminated
from pricewright.llm.frames import saved
from pricewright.llm.phrase_index import build_index, find_phrases
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    positions_to_ranges,
    extract_terms,
    sliding_windows,
)

BENCHMARK_ITEM = random_text(30, "item")


def make_items_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_overlap_counts(texts, items, width, slop):
    """Return the matched word positions, keyed by document ID, item ID and whether the match is exact."""
    matched_positions = defaultdict(set)
    for doc_id, text in texts.items():
        words = extract_terms(text)
        for item_id, item in items.items():
            for phrase in set(
                sliding_windows(
                    extract_terms(item), min(width, len(extract_terms(item)))
                )
            ) - {()}:
                for start in (
                    position for position, word in enumerate(words) if word == phrase[0]
                ):
                    remaining = iter(
                        enumerate(words[start : start + len(phrase) + slop], start + 1)
                    )
                    stops = [
                        next((stop for stop, word in remaining if word == term), None)
                        for term in phrase
                    ]
                    if stops[-1]:
                        is_exact = stops[-1] - start == len(phrase)
                        matched_positions[doc_id, str(item_id), is_exact].update(
                            range(start, stops[-1])
                        )
    return matched_positions


@pytest.mark.parametrize(("width", "slop"), [(10, 0), (4, 0), (6, 2)])
def test_phrase_search_matches_brute_force_scan(spark, width, slop):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(5 * n, n, vocabulary=4) for n in range(30)),
                "w0 " * 500,
            ]
        )
    )
    items = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(3 * n, -n, vocabulary=4) for n in range(8)),
                "w0 " * 30,
                "w1 nowhere",
            ]
        )
    )
    index = saved(build_index(make_documents_df(spark, texts), segment_bytes=700))
    matches = find_phrases(
        index, make_items_df(spark, items), width, slop, item_block_bytes=500
    ).collect()
    assert sorted(
        (row.doc_id, row.item_id, row.exact, row.start, row.stop) for row in matches
    ) == sorted(
        (*key, *span)
        for key, positions in reference_overlap_counts(
            texts, items, width, slop
        ).items()
        for span in positions_to_ranges(positions)
    )


def test_contamination_report_handles_edge_cases(spark):
    words = BENCHMARK_ITEM.split()
    rows = [
        (1, f"{random_text(100_000, 1)} {BENCHMARK_ITEM}"),
        (2, re.sub(" ", ", ", " ".join(words[:10]).upper())),
        (3, " ".join(words[:9])),
        (4, " ".join(words[9:18])),
        (5, "Café au lait_x CAFÉ AU LAIT"),
        *[(6, None), (6, None), (None, BENCHMARK_ITEM), (None, "clean")],
    ]
    items = [
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (10, " ".join(words[5:])),
        (None, "café au lait"),
        (11, "..."),
        (12, None),
    ]
    report_df = measure_contamination(
        make_documents_df(spark, rows, 1).withColumn("n_hit", lit("given")),
        make_items_df(spark, items),
    )
    assert sorted((row.doc_id or 0, *row[1:]) for row in report_df.collect()) == [
        (0, 1, 0, []),
        (0, 30, 30, ["10", "9"]),
        (1, 100_030, 30, ["10", "9"]),
        (2, 10, 10, ["9"]),
        (3, 9, 0, []),
        (4, 9, 0, []),
        (5, 7, 3, []),
        *[(6, 0, 0, [])] * 2,
    ]


def test_removes_only_contaminated_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (2, "clean"),
            (2, "clean"),
            (None, BENCHMARK_ITEM),
            (None, None),
        ],
    )
    clean_df = remove_contaminated(
        docs_df.withColumn("_hit", lit(7)), make_items_df(spark, {1: BENCHMARK_ITEM})
    )
    assert sorted(map(tuple, clean_df.collect()), key=str) == [
        (2, "clean", 7),
        (2, "clean", 7),
        (None, None, 7),
    ]


def test_handles_empty_inputs(spark):
    assert (
        measure_contamination(
            make_documents_df(spark, {}), make_items_df(spark, {1: BENCHMARK_ITEM})
        ).collect()
        == []
    )
    assert measure_contamination(
        make_documents_df(spark, {1: BENCHMARK_ITEM}), make_items_df(spark, {})
    ).collect() == [(1, 30, 0, [])]
    assert measure_contamination(
        make_documents_df(spark, {1: None}), make_items_df(spark, {1: ""})
    ).collect() == [(1, 0, 0, [])]
