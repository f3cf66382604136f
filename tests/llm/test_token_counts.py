"""Tests that chunked tokenization matches each tokenizer library's full-text encoding."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricewright.llm.token_counts import (
    TOKENIZERS_BY_SUFFIX,
    count_tokens,
    encode_in_chunks,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "a",
    "the",
    "ing",
    "'",
    "'ll",
    "1",
    "2024",
    ".",
    "===",
    "é",
    "é",
]
FRAGMENTS += [
    "中文",
    "😀",
    "𒀀",
    "İ",
    "<|endoftext|>",
    "<|end",
    "</s>",
    "▁",
    "x" * 40,
    " " * 40,
    "\x1f",
    "\x85",
]


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def file(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def tokenizer(file):
    return TOKENIZERS_BY_SUFFIX[file.suffix](file.read_bytes())


@pytest.fixture(scope="module")
def whole_ids(file):
    if file.suffix == ".model":
        return SentencePieceProcessor(model_file=str(file)).encode
    hf_tokenizer = Tokenizer.from_file(str(file))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=60, max_size=120),
    st.integers(1, 90),
    st.integers(1, 60),
)
@settings(max_examples=150, deadline=None, database=None)
def test_chunked_encoding_matches_full_text_encoding(
    tokenizer, whole_ids, fragments, chunk_chars, overlap_chars
):
    text = "".join(fragments)
    merged_ids = [
        token
        for ids in encode_in_chunks(tokenizer, text, chunk_chars, overlap_chars)
        for token in ids
    ]
    assert merged_ids == whole_ids(text) and tokenizer.count(text) == len(merged_ids)


def test_overlap_grows_only_around_spans_without_safe_boundaries(tokenizer, whole_ids):
    text = f"{random_text(3000, 1)} {'a' * 3000} {random_text(3000, 2)}"
    chunks = list(encode_in_chunks(tokenizer, text, 500, 64))
    assert [token for ids in chunks for token in ids] == whole_ids(text)
    assert len(chunks) > 60


def test_cjk_text_without_spaces_is_encoded_in_small_chunks(tokenizer, whole_ids):
    text = "".join(f"中文的句子{number}，没有空格。" for number in range(1000))
    chunks = list(encode_in_chunks(tokenizer, text, 500, 64))
    assert [token for ids in chunks for token in ids] == whole_ids(text)
    assert len(chunks) >= len(text) // 500


def test_counts_tokens_for_edge_case_rows(spark, file, whole_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(20_000, 1), "a<|endoftext|>b"]),
        (None, "no id"),
        (0, "twice"),
        (0, "twice"),
    ]
    docs = make_documents_df(spark, rows, 1).withColumn("n_tokens", lit("given"))
    expected = [(doc_id, text, len(whole_ids(text or ""))) for doc_id, text in rows]
    assert sorted(
        map(tuple, count_tokens(docs, str(file)).collect()), key=str
    ) == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), str(file)).collect() == []
