"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.decontamination import remove_contaminated
from pricewright.llm.frames import IntermediateTables, saved
from pricewright.llm.mixing import assign_cyclic_weights, resample_documents
from pricewright.llm.near_duplicates import remove_near_duplicates
from pricewright.llm.quality_rules import filter_by_rules
from pricewright.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_corpus_table
from pricewright.llm.sharding import assign_shards


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_rules(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows.

    Each duplicate cluster keeps one row with the smallest id. Rows with a null id are retained.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights.

    Upsampled rows keep their original ids. Documents with no words are dropped.
    """
    return resample_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns. Every row gets its own slot, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory, and is deleted as
    soon as the next stage's output is written.
    """
    *intermediate_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with IntermediateTables() as tables:
        for _, stage in intermediate_stages:
            with tables.pop_all():
                docs = tables.save(stage(spark, docs, sf_dir))
        return saved(last_stage(spark, docs, sf_dir))
