"""Registering Parquet directories as external tables in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pricewright.errors import ParameterError, StorageError

# Suffix of the staging table that is built first and then renamed to the target name.
INCOMING_SUFFIX = "__incoming"
# Distinguishes this package's table properties from those added by Spark and the metastore.
PROPERTY_PREFIX = "pricewright."

DEFINITION_TYPE = (
    "struct<folder string, schema string, partition_by array<string>, "
    "description string, properties map<string, string>>"
)


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table. `schema` is a JSON-serialized StructType."""

    folder: str
    schema: str
    partition_by: Sequence[str]
    description: str | None
    properties: Mapping[str, str]


def validate_identifier(name: str) -> str:
    """Return `name` if it is safe to use as an unescaped SQL identifier; otherwise raise ParameterError."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ParameterError(
            f"{name!r} cannot name a database, table, column or property"
        )
    return name


def register(spark: SparkSession, table: str, definition: TableDefinition) -> None:
    """Create or replace an external table from `definition`. Readers never see it with partitions missing."""
    staging_table = table + INCOMING_SUFFIX
    unregister(spark, staging_table)
    _create_table(spark, staging_table, definition)
    if definition.partition_by:
        spark.catalog.recoverPartitions(staging_table)
    unregister(spark, table)
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")


def unregister(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog if it exists, keeping its data files."""
    if spark.catalog.tableExists(table):
        require_external(spark, table)
        spark.sql(f"DROP TABLE {table}")


def require_external(spark: SparkSession, table: str) -> None:
    """Raise StorageError unless the table is external, since dropping a managed table deletes its files."""
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise StorageError(
            f"{table} was not made by a workspace; dropping it would delete someone else's data"
        )


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    properties = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {
        key.removeprefix(PROPERTY_PREFIX): value
        for key, value in properties
        if key.startswith(PROPERTY_PREFIX)
    }


def get_table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return {row.col_name: row.data_type for row in details}["Location"]


def _create_table(spark: SparkSession, table: str, definition: TableDefinition) -> None:
    schema = StructType.fromJson(json.loads(definition.schema))
    columns = ", ".join(
        f"`{validate_identifier(field.name)}` {field.dataType.simpleString()}"
        for field in schema
    )
    partition_columns = ", ".join(
        f"`{validate_identifier(name)}`" for name in definition.partition_by
    )
    properties = ", ".join(
        f"'{PROPERTY_PREFIX}{validate_identifier(key)}' = :property_{key}"
        for key in definition.properties
    )
    clauses = [
        f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') LOCATION :folder",
        partition_columns and f"PARTITIONED BY ({partition_columns})",
        definition.description and "COMMENT :description",
        properties and f"TBLPROPERTIES ({properties})",
    ]
    sql_params = {
        f"property_{key}": value for key, value in definition.properties.items()
    }
    sql_params |= {"folder": definition.folder, "description": definition.description}
    spark.sql(" ".join(filter(None, clauses)), sql_params)
