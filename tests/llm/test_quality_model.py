"""Tests for the attention-based quality classifier: gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pricewright.llm.quality_model import (
    QualityModel,
    QualitySettings,
    Weights,
    compute_activations,
    encode_passages,
    fit_quality_model,
    compute_gradient,
    score_quality,
)
from pricewright.llm.queries import quality_scores
from pricewright.sources.records import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

SETTINGS = QualitySettings(passage_words=20, updates=300)


def make_text_with_junk_if_odd(doc_id: int, passages: int = 8) -> str:
    """Generate clean passages, replacing one with junk if `doc_id` is odd."""
    parts = [random_text(20, (doc_id, index)) for index in range(passages)]
    if doc_id % 2:
        parts[doc_id % passages] = parts[doc_id % passages].replace("w", "$$")
    return " ".join(parts)


def make_labels_df(spark, pairs):
    return create_dataframe(
        spark,
        ({"doc_id": doc_id, "label": label} for doc_id, label in pairs),
        "doc_id bigint, label int",
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, {doc_id: make_text_with_junk_if_odd(doc_id) for doc_id in range(120)}
    )
    return fit_quality_model(
        docs,
        make_labels_df(spark, ((doc_id, 1 - doc_id % 2) for doc_id in range(120))),
        SETTINGS,
    )


def test_detects_single_junk_passage_in_long_unseen_document(spark, model):
    rows = score_quality(
        make_documents_df(
            spark,
            {n: make_text_with_junk_if_odd(n, passages=40) for n in range(1000, 1040)},
        ),
        model,
    ).collect()
    for row in rows:
        assert len(row.attention) == 40 and sum(row.attention) == pytest.approx(1)
        assert (row.score > 0.5) == (row.doc_id % 2 == 0)
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 40


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(scale=0.3, size=array.shape) for array in model.weights)
    )
    bags = encode_passages(
        pa.array(
            [
                make_text_with_junk_if_odd(1).encode(),
                b"",
                make_text_with_junk_if_odd(2).encode(),
            ]
        ),
        20,
    )
    targets = np.array([0, 1, 1])

    def compute_loss(**overrides):
        scores = compute_activations(weights._replace(**overrides), bags).scores
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for (name, array), gradient in zip(
        weights._asdict().items(), compute_gradient(weights, bags, targets)
    ):
        step = 1e-6 * rng.normal(size=array.shape)
        loss_delta = compute_loss(**{name: array + step}) - compute_loss(
            **{name: array - step}
        )
        assert loss_delta / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_model_is_invariant_to_duplicates_nulls_and_partitioning(
    spark, model, tmp_path
):
    rows = [
        (doc_id, make_text_with_junk_if_odd(doc_id)) for doc_id in [*range(120), 5, 500]
    ][::-1] + [(None, "no id")]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in [*range(120), 7]),
        (500, None),
        (None, 1),
        (600, 0),
    ]
    docs = make_documents_df(spark, rows, 2).withColumn("label", lit(0))
    retrained = fit_quality_model(docs, make_labels_df(spark, labels), SETTINGS)
    retrained.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.passage_words == 20 and all(
        map(np.array_equal, loaded.weights, model.weights)
    )


def test_edge_case_texts_get_valid_deterministic_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000, 1)]
    docs = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in texts)]
    ).withColumn("score", lit("given"))
    scores = {(row.text, row.score) for row in score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert score_quality(docs.limit(0), model).collect() == []


def test_empty_training_sample_gives_neutral_score(spark):
    docs = make_documents_df(spark, {1: make_text_with_junk_if_odd(1)})
    untrained = fit_quality_model(
        docs, make_labels_df(spark, [(1, 0)]), replace(SETTINGS, sample_passages=7)
    )
    assert score_quality(docs, untrained).first().score == 0.5


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    scored = quality_scores(spark, sample_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() >= 0.9
    ).all()
