"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels apply to whole documents rather than individual passages, so each document is modelled as a bag
of passages. Each passage is encoded, gated attention learns its weight, and the weighted mean of the
encodings is scored. A single bad passage can therefore determine the score of a long, otherwise clean text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from pricewright.llm.arrays import (
    RaggedArray,
    RollingHash,
    lengths_to_bounds,
    bytes_of,
    gather_ranges,
    find_words,
    hash_words,
    mix64,
    find_group_bounds,
    split_by_weight,
    ragged_indices,
)
from pricewright.llm.frames import (
    Batches,
    IntermediateTables,
    repartition_small_input,
    computed,
    require,
    with_struct_fields,
)
from pricewright.sources.records import create_dataframe

# Classes for the byte frequency features. All other bytes, such as control characters, share one extra class.
_BYTE_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in string.punctuation),
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
_REPEATED_NGRAM_SIZES = (1, 3)
NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + _WORD_LENGTHS
    + _WORD_BUCKETS
    + len(_REPEATED_NGRAM_SIZES)
    + 1
)


@dataclass(frozen=True)
class QualitySettings:
    """Model architecture and training hyperparameters.

    Training uses a seeded sample of whole labelled documents, capped at `sample_documents` documents and
    `sample_passages` passages in total. Each passage uses about 0.75 kB of driver memory.
    Training runs `updates` steps on batches of about `batch_passages`; a much longer document counts as several steps.
    """

    passage_words: int = 64
    encoding_units: int = 32
    attention_units: int = 16
    sample_documents: int = 10_000
    sample_passages: int = 100_000
    updates: int = 1000
    batch_passages: int = 512
    learning_rate: float = 0.01
    weight_decay: float = 3e-4
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.passage_words,
            self.encoding_units,
            self.attention_units,
            self.batch_passages,
        )
        require(
            min(*sizes, self.sample_documents, self.sample_passages) >= 1,
            "all sizes must be at least 1",
        )


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields have one row per passage, the rest one per document."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    passage_words: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a Parquet table with one row per weight array."""
        rows = (
            {
                "name": name,
                "shape": array.shape,
                "values": array.ravel(),
                "passage_words": self.passage_words,
            }
            for name, array in self.weights._asdict().items()
        )
        schema = (
            "name string, shape array<int>, values array<double>, passage_words int"
        )
        create_dataframe(spark, rows, schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        rows = spark.read.parquet(path).collect()
        arrays = {row["name"]: np.reshape(row["values"], row["shape"]) for row in rows}
        return cls(Weights(**arrays), rows[0]["passage_words"])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train the model on `labels`, which has a `doc_id` and a `label` (1 for good, 0 for bad).

    Other label values, null ids and labels with no matching document are ignored. Rows are deduplicated, and
    a document with both labels is used once per label. With no training data, every text scores 0.5. The
    result is deterministic regardless of row order or partitioning.
    """
    bags, targets = _collect_training_sample(docs, labels, settings)
    rng = np.random.default_rng(settings.seed)
    weights = _initialize_weights(settings, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (doc_idx, progress) in enumerate(
        _iter_minibatches(bags.lengths, settings, rng), 1
    ):
        batch = gather_ranges(bags.values, bags.bounds[doc_idx], bags.lengths[doc_idx])
        # Adam, with the learning rate decaying linearly to zero so the final batches do not bias the model.
        learning_rate = settings.learning_rate * (1 - progress)
        for param, grad, m, v in zip(
            weights,
            compute_gradient(weights, batch, targets[doc_idx]),
            first_moments,
            second_moments,
        ):
            grad = grad + settings.weight_decay * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return QualityModel(weights, settings.passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is good, and per-passage `attention` weights that sum to 1.

    The score depends only on the text, which is never truncated. A null text or one with no words is a single passage.
    Scoring needs no shuffle, and each row is scored independently of its id and of other rows.
    """
    weights = model.weights
    passage_words = model.passage_words

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            bags = encode_passages(batch["text"], passage_words)
            activations = compute_activations(weights, bags)
            # Floating-point error in a matrix product depends on the other rows, so round to make identical texts tie.
            attention = pa.ListArray.from_arrays(
                bags.bounds, activations.attention.round(9)
            )
            yield pa.record_batch(
                {"score": activations.scores.round(9), "attention": attention}
            )

    return with_struct_fields(
        repartition_small_input(docs),
        computed(score_batches, "score double, attention array<double>"),
    )


def encode_passages(column: pa.Array, passage_words: int) -> RaggedArray:
    """Split each text evenly into passages of at most `passage_words` words, with `NUM_FEATURES` features each.

    Features are the square roots of the relative frequencies of byte classes, word lengths, hashed words, and
    words and n-grams repeated within the document. The last feature encodes length relative to `passage_words`.
    """
    texts = bytes_of(column)
    words = find_words(texts)
    hashes = hash_words(texts, words)
    passage_counts = np.maximum(-(-hashes.lengths // passage_words), 1)
    doc_idx, passage_idx = ragged_indices(passage_counts)
    word_bounds = np.append(
        words.bounds[doc_idx]
        + passage_idx * hashes.lengths[doc_idx] // passage_counts[doc_idx],
        len(words.starts),
    )
    byte_bounds = np.append(words.starts, len(texts.values))[word_bounds]
    byte_bounds[lengths_to_bounds(passage_counts)] = texts.bounds

    def compute_frequencies(
        bin_ids: np.ndarray, n_bins: int, bounds: np.ndarray
    ) -> np.ndarray:
        flat_idx = (
            np.repeat(np.arange(len(doc_idx)) * n_bins, np.diff(bounds)) + bin_ids
        )
        counts = np.bincount(flat_idx, minlength=len(doc_idx) * n_bins).reshape(
            -1, n_bins
        )
        return counts / np.maximum(np.diff(bounds), 1)[:, None]

    features = [
        compute_frequencies(
            _CLASS_OF_BYTE.take(texts.values), len(_BYTE_CLASSES) + 1, byte_bounds
        ),
        compute_frequencies(
            np.minimum(words.stops - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            word_bounds,
        ),
        compute_frequencies(
            (hashes.values % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS, word_bounds
        ),
        *(
            compute_frequencies(
                _starts_repeated_ngram(hashes, ngram_size), 2, word_bounds
            )[:, 1:]
            for ngram_size in _REPEATED_NGRAM_SIZES
        ),
        np.diff(word_bounds)[:, None] / passage_words,
    ]
    return RaggedArray(
        np.sqrt(np.hstack(features, dtype=np.float32)),
        lengths_to_bounds(passage_counts),
    )


def compute_activations(weights: Weights, bags: RaggedArray) -> Activations:
    bag_starts = bags.bounds[:-1]
    bag_sizes = bags.lengths
    encodings = np.tanh(bags.values @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encodings @ weights.content)
    gate = _sigmoid(encodings @ weights.gate)
    attention_logits = (content * gate) @ weights.attention
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encodings, bag_starts)
    scores = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encodings, content, gate, attention, pooled, scores)


def compute_gradient(
    weights: Weights, bags: RaggedArray, targets: np.ndarray
) -> Weights:
    """Return the gradient of the cross-entropy loss, averaged over documents."""
    encodings, content, gate, attention, pooled, scores = compute_activations(
        weights, bags
    )
    doc_idx = np.repeat(np.arange(len(targets)), bags.lengths)
    grad_logits = (scores - targets) / len(targets)
    grad_passage_logits = attention * grad_logits[doc_idx]
    grad_attention_logits = grad_passage_logits * (
        (encodings - pooled[doc_idx]) @ weights.output
    )
    grad_gated = np.outer(grad_attention_logits, weights.attention)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encodings = (
        np.outer(grad_passage_logits, weights.output)
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_preactivation = grad_encodings * (1 - encodings**2)
    return Weights(
        encoder=bags.values.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=encodings.T @ grad_content,
        gate=encodings.T @ grad_gate,
        attention=grad_attention_logits @ (content * gate),
        output=grad_logits @ pooled,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> tuple[RaggedArray, np.ndarray]:
    """Collect the sample's passage features and labels. Encoding runs on the executors, for sampled documents only."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            bags = encode_passages(batch["text"], settings.passage_words)
            serialized_bags = [
                bag.tobytes() for bag in np.split(bags.values, bags.bounds[1:-1])
            ]
            yield pa.record_batch(
                {"passages": bags.lengths, "features": serialized_bags}
            )

    sort_keys = xxhash64(lit(settings.seed), "doc_id"), "doc_id", "label"
    valid_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .filter(col("label").isin(0, 1))
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sort_keys)
        .limit(settings.sample_documents)
    )
    with IntermediateTables() as intermediates:
        sampled_docs = repartition_small_input(docs.select("doc_id", "text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        encoded_docs = intermediates.save(
            with_struct_fields(
                sampled_docs,
                computed(encode_batches, "passages bigint, features binary"),
            ).drop("text")
        )
        # The unpartitioned window below only sees one small row per sampled document.
        passage_counts = encoded_docs.groupBy("doc_id", "label").agg(
            F.max("passages").alias("passages")
        )
        eligible_docs = passage_counts.filter(
            col("passages") <= settings.sample_passages
        )
        running_totals = eligible_docs.withColumn(
            "so_far", F.sum("passages").over(Window.orderBy(*sort_keys))
        )
        docs_within_limit = broadcast(
            running_totals.filter(col("so_far") <= settings.sample_passages)
        )
        sample = (
            encoded_docs.join(docs_within_limit, ["doc_id", "label"], "semi")
            .dropDuplicates(["doc_id", "label"])
            .toArrow()
        )

    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = (
        bytes_of(sample["features"].combine_chunks())
        .values.view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    return (
        RaggedArray(features, lengths_to_bounds(sample["passages"].to_numpy())),
        sample["label"].to_numpy(),
    )


def _iter_minibatches(
    passage_counts: np.ndarray, settings: QualitySettings, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each minibatch's document indices and the fraction of training completed, reshuffling every epoch."""
    completed_steps = 0
    while len(passage_counts):
        order = rng.permutation(len(passage_counts))
        for start, stop in split_by_weight(
            passage_counts[order], settings.batch_passages
        ):
            if completed_steps >= settings.updates:
                return
            yield order[start:stop], completed_steps / settings.updates
            completed_steps += max(
                1, passage_counts[order[start:stop]].sum() // settings.batch_passages
            )


def _initialize_weights(settings: QualitySettings, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    encoding_units = settings.encoding_units
    attention_units = settings.attention_units
    return Weights(
        encoder=sample_normal(NUM_FEATURES, encoding_units),
        encoder_bias=np.zeros(encoding_units),
        content=sample_normal(encoding_units, attention_units),
        gate=sample_normal(encoding_units, attention_units),
        attention=sample_normal(attention_units),
        output=np.zeros(encoding_units),
        output_bias=np.zeros(1),
    )


def _starts_repeated_ngram(words: RaggedArray, ngram_size: int) -> np.ndarray:
    """Flag each word that starts an n-gram repeated in the same text. N-grams are truncated at the end of the text."""
    doc_idx = np.repeat(np.arange(len(words.lengths)), words.lengths)
    starts = np.arange(len(words.values))
    keys = RollingHash(words.values).between(
        starts, np.minimum(starts + ngram_size, words.bounds[doc_idx + 1])
    ) ^ mix64(doc_idx)
    order = np.argsort(keys)
    counts = np.diff(find_group_bounds(keys[order]))
    is_repeated = np.empty(len(keys), bool)
    is_repeated[order] = np.repeat(counts > 1, counts)
    return is_repeated


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
