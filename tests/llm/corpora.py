"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.records import create_dataframe

Texts = Mapping[int, str | None]

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    "é" * 300,
    "a\x00b\x1fc d e\x85f",
    "𒀀 😀\tx\x0by\x0cz\r\n",
)


def make_documents_df(
    spark: SparkSession, texts: Texts | Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    return create_dataframe(spark, records, "doc_id bigint, text string").repartition(
        num_partitions
    )


def random_text(num_words: int, seed: object, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    words = text.split(" ")
    rng = random.Random(str(seed))
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_repetitive_corpus() -> dict[int, str | None]:
    """Build a shuffled corpus of exact and near duplicates, variable-length overlaps, and repetitive or long texts."""
    passage = random_text(120, "passage")
    original = random_text(400, "original")
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        original,
        original.replace(" ", "\n  "),
    ]
    texts += [f"{random_text(60_000, 'long')} {passage}"]
    texts += [apply_random_edits(original, 3, seed) for seed in range(8)]
    texts += [
        f"{random_text(seed, seed)} {passage} {random_text(40 - seed, -seed)}"
        for seed in range(40)
    ]
    texts += [
        f"{random_text(7, length)} {' '.join(passage.split()[9 : 9 + length])} end"
        for length in range(30, 55)
    ]
    texts += [
        "la " * 3000,
        "la " * 2000 + "di",
        "ab" * 150,
        "é" * 100,
        f"{random_text(70, 'own')} {random_text(70, 'own')}",
    ]
    texts += [random_text(300, seed, vocabulary=2) for seed in range(5)]
    random.Random(0).shuffle(texts)
    return {7 * index - 100: text for index, text in enumerate(texts)}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def sliding_windows(tokens: Sequence, width: int) -> list:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def merge_windows(starts: Iterable[int], width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into half-open ranges."""
    return positions_to_ranges(
        {position for start in starts for position in range(start, start + width)}
    )


def positions_to_ranges(positions: set[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def drop_spans(tokens: Sequence, spans: Iterable[tuple[int, int]]) -> list:
    dropped_positions = {position for span in spans for position in range(*span)}
    return [
        token
        for position, token in enumerate(tokens)
        if position not in dropped_positions
    ]


def repeated_byte_spans(
    texts: Texts, width: int, keep_first: bool
) -> dict[int, list[tuple[int, int]]]:
    occurrences_by_window = defaultdict(list)
    starts = defaultdict(list)
    for doc_id in sorted(texts):
        for start, window in enumerate(
            sliding_windows((texts[doc_id] or "").encode(), width)
        ):
            occurrences_by_window[window].append((doc_id, start))
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            starts[doc_id].append(start)
    return {doc_id: merge_windows(starts[doc_id], width) for doc_id in texts}


def repeated_word_spans(texts: Texts, width: int) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        windows = sliding_windows(split_words(texts[doc_id]), width)
        spans[doc_id] = merge_windows(
            (start for start, window in enumerate(windows) if window in seen), width
        )
        seen.update(windows)
    return spans


def jaccard_clusters(
    texts: Texts, threshold_percent: int = 80
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and link count, computed from all-pairs Jaccard similarity."""
    shingles = {
        doc_id: set(sliding_windows(split_words(text), 5) or [tuple(split_words(text))])
        for doc_id, text in texts.items()
    }
    cluster_ids, link_counts = {doc_id: doc_id for doc_id in texts}, Counter()
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts.update((left_id, right_id))
            low, high = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            if low != high:
                cluster_ids = {
                    doc_id: low if cluster_id == high else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    return {doc_id: (cluster_ids[doc_id], link_counts[doc_id]) for doc_id in texts}
