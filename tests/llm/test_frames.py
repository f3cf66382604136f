"""Tests for the helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm.arrays import rebatch_by_key, hash_column_words
from pricewright.llm.frames import IntermediateTables
from tests.support import Stop, local_path

WORDS = st.sampled_from(
    [b"a", b"a\0", b"12345678", b"123456789", b"x" * 64, b"x" * 65, b"x" * 64 + b"y"]
)


@given(st.lists(st.lists(WORDS, max_size=5), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_column_words(pa.array([b"\t ".join(text) for text in texts]))
    words = sum(texts, [])
    assert list(hashes.lengths) == list(map(len, texts))
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(st.lists(st.integers(0, 4), max_size=20), st.integers(1, 6))
@settings(deadline=None, database=None)
def test_rebatching_never_splits_a_key_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys) and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))


def test_intermediate_tables_delete_files_and_restore_config_on_failure(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with pytest.raises(Stop), IntermediateTables() as intermediates:
        files = list(map(local_path, intermediates.save(spark.range(3)).inputFiles()))
        assert files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        raise Stop
    assert not any(file.exists() for file in files)
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )
