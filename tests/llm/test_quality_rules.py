"""Tests for the compiled quality rules against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pricewright.errors import ParameterError
from pricewright.llm.quality_rules import Rule, apply_rules, filter_by_rules
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    make_repetitive_corpus,
    merge_windows,
    sliding_windows,
    split_words,
)

CLEAN_TEXT = "The " + " of ".join(random_text(4, seed) for seed in range(10))


def reference_text_stats(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    window_counts = Counter(windows)
    repeated_spans = merge_windows(
        (start for start, window in enumerate(windows) if window_counts[window] > 1), 8
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        sum(end - start for start, end in repeated_spans),
    )


def test_text_stats_match_reference(spark):
    extra_texts = [
        "a " * 8,
        "a " * 9,
        "x\nx\n x\nx\r\n \n \nx",
        "<#>\n$%&|*",
        "a b c d e f g h X a b c d e f g h",
    ]
    texts = make_repetitive_corpus() | dict(enumerate(extra_texts, 10_000))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    rows = (
        apply_rules(make_documents_df(spark, texts))
        .select("doc_id", *stat_columns)
        .collect()
    )
    assert {row[0]: row[1:] for row in rows} == {
        doc_id: reference_text_stats(text) for doc_id, text in texts.items()
    }


def test_each_rule_flags_its_violation(spark):
    phrases = [f"the {random_text(9, seed)}" for seed in range(6)]
    cases = {
        CLEAN_TEXT: [],
        None: ["too_short"],
        "the end": ["too_short"],
        f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeated_phrases"],
        CLEAN_TEXT.replace("w", "w" * 15): ["word_length"],
        CLEAN_TEXT.replace("w", "#"): ["symbols"],
        random_text(50, 1): ["few_stop_words"],
        CLEAN_TEXT + "\nmenu" * 5: ["repeated_lines"],
        "\n".join(f" • {phrase}" for phrase in phrases): ["bullet_lines"],
        "\n".join(f"{phrase}... " for phrase in phrases): ["ellipsis_lines"],
    }
    rows = apply_rules(make_documents_df(spark, enumerate(cases))).collect()
    assert {row.text: row.failed_rules for row in rows} == cases
    assert [row.text for row in rows if row.kept] == [CLEAN_TEXT]


def test_rule_bounds_are_inclusive(spark):
    docs = make_documents_df(
        spark, {count: "# " * count + "a " * (100 - count) for count in (6, 7, 29, 30)}
    )
    rules = [Rule("symbols", "n_symbols", per="n_words", lowest=0.07, highest=0.29)]
    assert sorted(row.doc_id for row in filter_by_rules(docs, rules).collect()) == [
        7,
        29,
    ]
    with pytest.raises(ParameterError):
        Rule("unknown", "n_sentences")


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(None, CLEAN_TEXT), (1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, "")]
    )
    docs = docs.withColumns(dict.fromkeys(["KEPT", "words", "x", "a.b"], lit("given")))
    assert sorted(row.kept for row in apply_rules(docs).collect()) == [
        False,
        True,
        True,
        True,
    ]
    assert [row[1:] for row in filter_by_rules(docs).collect()] == [
        (CLEAN_TEXT, *["given"] * 4)
    ] * 3
    assert apply_rules(docs.limit(0)).collect() == []


def test_plan_has_no_udfs_or_shuffles_and_tokenizes_once(spark, small_dir):
    filtered_df = apply_rules(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).filter("kept AND n_words > 30")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count(r"regexp_extract_all(coalesce(text") == 2
    ), "once for words and once for symbols"
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
