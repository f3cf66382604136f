"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    shiftright,
    struct,
    transform,
)

from pricewright.errors import ParameterError
from pricewright.llm.arrays import MAX_BATCH_BYTES, split_batches
from pricewright.operators.joins import estimate_size_bytes
from pricewright.sources.scratch import materialize, materialized

# A word is a maximal sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]


class IntermediateTables(ExitStack):
    """Context manager that keeps an operator's intermediate tables in shared scratch storage until exit."""

    def save(self, df: DataFrame) -> DataFrame:
        with _shuffle_file_cleanup(df.sparkSession):
            return self.enter_context(materialized(df))


def saved(df: DataFrame) -> DataFrame:
    """Materialize `df` for the lifetime of the application.

    Use this instead of `IntermediateTables.save` for tables that the operator's result reads from.
    """
    with _shuffle_file_cleanup(df.sparkSession):
        return materialize(df)


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ParameterError(message)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary").alias("text")


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text_bytes())


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition an input smaller than one file split so expensive per-row work does not run on a single core."""
    spark = docs.sparkSession
    size_bytes = estimate_size_bytes(docs)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MAX_BATCH_BYTES
    )
    fits_one_split = (
        size_bytes < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        docs.repartition(n_partitions)
        if fits_one_split and n_partitions > max(1, len(docs.inputFiles()))
        else docs
    )


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of `df`."""
    max_underscores = max(
        (len(name) - len(name.lstrip("_")) for name in df.columns), default=0
    )
    return ["_" * (max_underscores + 1) + name for name in base_names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing any columns with the same names.

    Unpacking it with a generator keeps the optimizer from copying the struct's expression into
    every downstream filter and projection that reads a field.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, inline(array(struct_col)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row.

    Referenced directly in a higher-order function's lambda, it would be evaluated once per element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def computed(
    compute: Callable[[Batches], Batches], schema: str, *more_inputs: Column
) -> Column:
    """Run `compute` as an Arrow UDF that returns one struct per input row.

    `compute` receives size-bounded batches containing the text bytes and `more_inputs`.
    """

    def compute_structs(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in compute(
            split_batches(map(pa.RecordBatch.from_struct_array, struct_arrays))
        ):
            yield result.to_struct_array()

    return arrow_udf(compute_structs, schema)(struct(text_bytes(), *more_inputs))


def sum_weights_by_slice(
    df: DataFrame, group_col: str, hash_col: str, weight_col: str
) -> DataFrame:
    """Return the `total` weight per `group` and `slice`, where a slice is a range of the 64-bit `hash_col`."""
    keys = col(group_col).alias("group"), _hash_to_slice(
        df.sparkSession, hash_col
    ).alias("slice")
    return df.groupBy(*keys).agg(F.sum(weight_col).alias("total"))


def with_offsets(
    df: DataFrame,
    totals: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    weight_col: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the cumulative weight of all preceding rows in each row's group.

    `order_cols` must start with the hash column passed to `sum_weights_by_slice`. Sorting is per slice
    rather than per group, and the rows are shuffled once. Any extra columns of `totals` are added as
    well, which attaches group-level attributes to the rows without a skewed join.
    """
    extra_cols = totals.drop("group", "slice", "total").columns
    slice_col, slice_offset_col = unique_column_names(df, "slice", "carried")
    slice_window = Window.partitionBy("group").orderBy("slice")
    slice_offsets = totals.select(
        col("group").alias(group_col),
        col("slice").alias(slice_col),
        (F.sum("total").over(slice_window) - col("total")).alias(slice_offset_col),
        *extra_cols,
    )
    row_window = (
        Window.partitionBy(group_col, slice_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        col(slice_offset_col) + F.sum(weight_col).over(row_window) - col(weight_col)
    )
    sliced = df.withColumn(slice_col, _hash_to_slice(df.sparkSession, order_cols[0]))
    return sliced.join(slice_offsets, [group_col, slice_col]).select(
        *map(quoted, df.columns), *extra_cols, offset.alias(name)
    )


def _hash_to_slice(spark: SparkSession, hash_col: str) -> Column:
    """Return enough leading bits of the hash to give at least eight slices per shuffle partition."""
    bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    return shiftright(hash_col, 64 - bits)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a table's shuffle files once it is written instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
