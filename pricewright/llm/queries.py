"""Jobs that run the corpus operators on a directory of tables and return one summary row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from pricewright.llm.arc_conversion import convert_arc
from pricewright.llm.decontamination import measure_contamination
from pricewright.llm.frames import WORD_PATTERN, text_bytes
from pricewright.llm.mixing import assign_cyclic_weights, plan_mix
from pricewright.llm.near_duplicates import cluster_near_duplicates
from pricewright.llm.quality_model import fit_quality_model, score_quality
from pricewright.llm.quality_rules import BASE_RULES, apply_rules
from pricewright.llm.repeats import total_span_length
from pricewright.llm.sharding import assign_shards
from pricewright.llm.substring_dedup import remove_repeated_passages
from pricewright.llm.suffix_dedup import remove_repeated_bytes
from pricewright.llm.token_counts import count_tokens

NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def convert_archives(
    spark: SparkSession, data_dir: str, *, warc_folder: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert a directory of ARC files to WARC and report each file's record count and any corruption."""
    return convert_arc(
        spark, data_dir, warc_folder, min_revisit_bytes=min_revisit_bytes, strict=False
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by byte size and co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_bytes())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model with 20% of the documents held out, then score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_docs = score_quality(
        docs,
        fit_quality_model(
            docs, train_labels.select("doc_id", col("quality").alias("label"))
        ),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, including first occurrences, and hash each document's remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        (length("kept") + total_span_length("removed")).alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and report whether it passes the rules."""
    rule_results = apply_rules(read_corpus_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return rule_results.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and hash each document's remaining words."""
    remaining_words = concat_ws(
        " ", regexp_extract_all("kept_text", lit(WORD_PATTERN), 0)
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix with source weights 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def token_lengths(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the limit. The default tokenizer is loaded from `$TOKENIZER_DIR`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn("n_bytes", length(text_bytes()).cast("bigint"))
    token_counts = count_tokens(
        docs_with_size,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and hash the matching item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
