"""Readers that load `<data_dir>/<table>.parquet`, a file or a directory, with its declared schema.

NaN and infinite values are treated as missing. Every reader converts them to null, so that
downstream jobs only have to handle one representation of a missing value.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, get, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from pricewright.errors import SchemaError
from pricewright.sources.folders import matching_paths
from pricewright.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return nullify_non_finite(
        spark.read.schema(SCHEMAS[table]).parquet(_path(data_dir, table))
    )


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    return bool(matching_paths(spark, _path(data_dir, table)))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read the table's files as a stream, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory, but a glob with one alternative also matches a single file.
    return nullify_non_finite(reader.parquet(_path(data_dir, "{" + table + "}")))


def read_validated_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like `read_table`, but raise SchemaError if any file has a missing column or a type mismatch.

    Merging the Parquet footer schemas detects type mismatches. A column missing from only some files
    looks like an all-null column there, so a second check distinguishes them. Both run on the executors.
    """
    path = _path(data_dir, table)
    expected = SCHEMAS[table]
    try:
        merged_df = spark.read.option("mergeSchema", "true").parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"the files of {path} disagree about a column's type"
        ) from error
    _require_columns(path, merged_df.schema, expected)

    for file, missing in _find_missing_columns(spark, path, expected).take(1):
        _require_columns(
            unquote(file),
            StructType([field for field in expected if field.name not in missing]),
            expected,
        )
    return read_table(spark, data_dir, table)


def fingerprint(*dfs: DataFrame) -> str:
    """Return a hash that changes when an input file is added, removed or rewritten. Reads only file metadata."""
    if not (files := sorted({file for df in dfs for file in df.inputFiles()})):
        return "no files"
    files_df = (
        dfs[0]
        .sparkSession.read.format("binaryFile")
        .load([unquote(file) for file in files])
    )
    return files_df.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    template = "IF(abs({0}) < double('infinity'), {0}, NULL) AS {0}"
    return df.selectExpr(
        [
            template.format(name) if dtype == "double" else name
            for name, dtype in df.dtypes
        ]
    )


def _find_missing_columns(
    spark: SparkSession, path: str, expected: StructType
) -> DataFrame:
    """Return each non-empty `file` that is missing expected columns, with their names in `absent`.

    Spark applies a column's default only when the file lacks the column, never to a stored null.
    Such a file therefore has higher non-null counts when read with defaults than without.
    """

    def count_non_nulls(schema: StructType, alias: str) -> DataFrame:
        by_file = (
            spark.read.schema(schema)
            .parquet(path)
            .groupBy(col("_metadata.file_path").alias("file"))
        )
        return by_file.agg(array(*map(count, schema.names)).alias(alias))

    schema_with_defaults = StructType([_with_default(field) for field in expected])
    counts = count_non_nulls(expected, "stored").join(
        count_non_nulls(schema_with_defaults, "filled"), "file"
    )
    missing = F.filter(
        lit(expected.names), lambda _, i: get("stored", i) < get("filled", i)
    )
    return counts.filter("stored != filled").select("file", missing.alias("absent"))


def _with_default(field: StructField) -> StructField:
    dtype = field.dataType
    default_sql = (
        "array()"
        if dtype.typeName() == "array"
        else "true" if dtype.typeName() == "boolean" else "'1970'"
    )
    return StructField(
        field.name,
        dtype,
        metadata={"EXISTS_DEFAULT": f"CAST({default_sql} AS {dtype.simpleString()})"},
    )


def _require_columns(path: str, actual: StructType, expected: StructType) -> None:
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")


def _path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"
