"""Tests for suffix-array and difference-cover deduplication against brute-force references."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pricewright.errors import ParameterError
from pricewright.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from pricewright.llm.suffix_dedup import longest_previous_factors, remove_repeated_bytes
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    repeated_byte_spans,
    repeated_word_spans,
    make_repetitive_corpus,
    drop_spans,
    split_words,
)

TEXTS = make_repetitive_corpus()
parametrize_removal_operators = pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_repeated_passages]
)


@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
@settings(deadline=None, database=None)
def test_longest_previous_factors_match_brute_force(text, min_length):
    def lcp_length(left, right):
        return len(os.path.commonprefix([text[left:], text[right:]]))

    suffixes = np.array(sorted(range(len(text)), key=lambda start: text[start:]))
    lcp_array = np.array(list(map(lcp_length, suffixes, suffixes[1:])), int)
    for start, length, source in zip(
        suffixes, *longest_previous_factors(suffixes, lcp_array, min_length)
    ):
        longest = max(
            (lcp_length(start, earlier) for earlier in range(start)), default=0
        )
        assert length == (longest if longest >= min_length else 0)
        assert (
            source == -1
            if length == 0
            else suffixes[source] < start
            and lcp_length(start, suffixes[source]) == length
        )


@pytest.mark.parametrize(
    ("min_bytes", "keep_first", "bucket_pieces"),
    [(200, True, 4096), (200, False, 3), (31, True, 3)],
)
def test_repeated_bytes_match_brute_force(spark, min_bytes, keep_first, bucket_pieces):
    expected = repeated_byte_spans(TEXTS, min_bytes, keep_first)
    rows = remove_repeated_bytes(
        make_documents_df(spark, TEXTS), min_bytes, keep_first, bucket_pieces
    ).collect()
    assert {row.doc_id: list(map(tuple, row.removed)) for row in rows} == expected
    assert all(
        row.kept == bytes(drop_spans((row.text or "").encode(), row.removed))
        for row in rows
    )


@pytest.mark.parametrize(
    ("min_words", "cover", "bucket_pieces"),
    [
        (50, DifferenceCover(), 4096),
        (50, DifferenceCover(), 2),
        (9, DifferenceCover(7, (0, 1, 3)), 5),
    ],
)
def test_repeated_passages_match_brute_force(spark, min_words, cover, bucket_pieces):
    expected = repeated_word_spans(TEXTS, min_words)
    rows = remove_repeated_passages(
        make_documents_df(spark, TEXTS), min_words, cover, bucket_pieces
    ).collect()
    assert {row.doc_id: list(map(tuple, row.removed)) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(split_words(row.text))
        assert split_words(row.kept_text) == drop_spans(
            split_words(row.text), row.removed
        )
        assert row.removed or row.kept_text == (row.text or "")


@parametrize_removal_operators
def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, remove):
    text = random_text(80, 1)
    other_text = random_text(80, 2)
    docs = make_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (2, text),
            (None, text),
            (None, other_text),
            (3, other_text),
        ],
    )
    docs = docs.withColumns(
        dict.fromkeys(["removed", "spans", "_spans", "start", "a.b"], lit("given"))
    )
    rows = remove(docs).collect()
    assert sorted((row.doc_id or 0, len(row.removed)) for row in rows) == [
        *[(0, 0), (0, 0), (1, 0), (1, 0)],
        *[(2, 1), (2, 1), (3, 0)],
    ]
    assert {
        row[name] for row in rows for name in ("spans", "_spans", "start", "a.b")
    } == {"given"}


@parametrize_removal_operators
def test_empty_input_returns_no_rows(spark, remove):
    assert (
        remove(make_documents_df(spark, {})).select("doc_id", "removed").collect() == []
    )


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ParameterError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
