"""End-to-end tests for the corpus pipeline, using documents with injected data quality issues."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    split_words,
)

BENCHMARK_ITEM = random_text(15, "item")


def make_article(seed: object, num_sentences: int = 30) -> str:
    return " ".join(
        f"the {random_text(6, (seed, index))}" for index in range(num_sentences)
    )


@pytest.fixture
def corpus_dir(tmp_path):
    clean_texts = [make_article(seed) for seed in range(60)]
    bad_texts = [
        *EDGE_CASE_TEXTS,
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, 1),
        f"{make_article('leak')} {BENCHMARK_ITEM}",
    ]
    bad_texts += [make_article("junk").replace("w", "#")]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ("a", "b", None)[doc_id % 3],
            "kept": 7,
            "slot": "given",
        }
        for doc_id, text in enumerate(clean_texts + bad_texts)
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[3]]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_shards_contain_only_clean_documents_in_target_proportions(spark, corpus_dir):
    result_pdf = run(spark, corpus_dir).toPandas()
    assert set(range(0, 60, 3)) <= set(result_pdf.doc_id) <= set(range(60)) and set(
        result_pdf.kept
    ) == {7}
    words_per_source = (
        result_pdf.text.map(lambda text: len(split_words(text)))
        .groupby(result_pdf.source.fillna("null"))
        .sum()
    )
    assert list(words_per_source / (60 * 210)) == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=1 / 60
    )
    assert set(result_pdf.shard) == set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result_pdf.groupby("shard").slot
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_empty_input(spark, corpus_dir, name, stage):
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    result_df = stage(spark, empty_df, corpus_dir)
    assert result_df.collect() == [] and (
        name == "sharding" or result_df.columns == empty_df.columns
    )
