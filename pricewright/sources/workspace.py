"""Spark catalog databases and tables, backed by Parquet files under a single root directory.

All tables are external. Replacing a table writes to a new directory and updates the catalog
only after the write completes. A failed write therefore has no effect, a table can be rebuilt
from itself, and no data is moved, which matters on object stores. Each directory also stores
its table definition, so a workspace can be reopened without a persistent metastore.

A workspace only deletes directories it wrote itself. Directories from earlier applications remain
in storage when their table is replaced or dropped. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from pricewright.errors import StorageError
from pricewright.sources import catalog
from pricewright.sources.catalog import (
    DEFINITION_TYPE,
    INCOMING_SUFFIX,
    TableDefinition,
    validate_identifier,
)
from pricewright.sources.folders import OwnedFolder, matching_paths, qualify_path
from pricewright.sources.scratch import new_scratch_folder

# The databases for facts and dimensions, feature tables, predictions, and runs and models.
SILVER = "ml_silver"
FEATURE_STORE = "feature_store"
GOLD = "ml_gold"
TRACKING = "ml_tracking"
DATABASES = (SILVER, FEATURE_STORE, GOLD, TRACKING)

_DEFINITION_FILE = "definition.json"
_DEFINITION_FILE_SCHEMA = f"prefix string, database string, table string, noted_at bigint, definition {DEFINITION_TYPE}"


class Workspace:
    """Storage for the tables that jobs write. `prefix` is prepended to every database name."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = qualify_path(spark, str(root))
        self.prefix = prefix
        # Directories written by this instance for each table, oldest first.
        self.own_folders: dict[str, list[OwnedFolder]] = defaultdict(list)

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Workspace:
        """Open a persistent workspace, re-registering tables that earlier applications wrote under `root`."""
        workspace = cls(spark, root, prefix)
        workspace._require_own_databases()
        if files := matching_paths(
            spark, f"{workspace.root}/tables/*/*/{_DEFINITION_FILE}"
        ):
            metadata_df = spark.read.json(
                files, _DEFINITION_FILE_SCHEMA, mode="DROPMALFORMED"
            ).filter(col("prefix") == prefix)
            latest_definitions = metadata_df.groupBy("database", "table").agg(
                max_by("definition", "noted_at")
            )
            for database, name, definition in latest_definitions.collect():
                table = workspace.table(database, name)
                if definition and not table.exists():
                    workspace.create_database(database)
                    catalog.register(
                        spark, table.name, TableDefinition(**definition.asDict())
                    )
        return workspace

    @classmethod
    def standard(cls, spark: SparkSession) -> Workspace:
        """Create a workspace with unprefixed database names that writes to the shared scratch directory."""
        return cls(spark, new_scratch_folder(spark, "workspaces").path)

    @classmethod
    def isolated(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace with a unique database prefix in the shared scratch directory."""
        return cls(
            spark,
            new_scratch_folder(spark, "workspaces").path,
            prefix=f"pw_{uuid4().hex[:12]}_",
        )

    def table(self, database: str, name: str) -> Table:
        return Table(self, database, name)

    def database_name(self, database: str) -> str:
        return validate_identifier(self.prefix + database)

    def has_database(self, database: str) -> bool:
        return self.spark.catalog.databaseExists(self.database_name(database))

    def create_database(self, database: str) -> None:
        """Create the database if it does not exist. Its directory stays empty because tables are stored outside it."""
        if not self.has_database(database):
            name = self.database_name(database)
            folder = f"{self.root}/databases/{name}-{uuid4().hex}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :folder",
                {"folder": folder},
            )

    def table_names(self, database: str) -> list[str]:
        """Return the table names in a database, or an empty list if it does not exist."""
        return [
            name
            for name in self._listed(database)
            if not name.endswith(INCOMING_SUFFIX)
        ]

    def drop_database(self, database: str) -> None:
        """Drop the database and its tables, if it exists."""
        if not self.has_database(database):
            return
        name = self.database_name(database)
        if matching_paths(
            self.spark, f"{self.spark.catalog.getDatabase(name).locationUri}/*"
        ):
            raise StorageError(
                f"the folder of database {name} holds someone else's data, which Spark would delete"
            )
        for table in self._listed(database):
            self.table(database, table).drop()
        self.spark.sql(f"DROP DATABASE {name}")

    def _require_own_databases(self) -> None:
        """Raise if another workspace uses these database names, since the two would read and write each other's tables."""
        for table in (
            self.table(database, name)
            for database in DATABASES
            for name in self.table_names(database)
        ):
            location = (
                catalog.get_table_location(self.spark, table.name)
                if table.properties()
                else None
            )
            if location and not unquote(location).startswith(
                unquote(f"{self.root}/tables/")
            ):
                raise StorageError(
                    f"{table.name} belongs to another workspace; give this one a prefix"
                )

    def _listed(self, database: str) -> list[str]:
        if not self.has_database(database):
            return []
        tables = self.spark.sql(
            f"SHOW TABLES IN {self.database_name(database)}"
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)


class Table:
    """A reference to a catalog table in a workspace. The table may not exist yet."""

    def __init__(self, workspace: Workspace, database: str, name: str):
        self.workspace = workspace
        self.spark = workspace.spark
        self.database = database
        self.short_name = validate_identifier(name)
        self.name = f"{workspace.database_name(database)}.{name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            raise StorageError(f"table {self.name} does not exist")
        # Streaming queries write through their own session, so this session's cached file listing can be stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        """Return the custom table properties, `partition_by`, and a `table_id` that is stable until `replace` or `drop`."""
        return catalog.get_table_properties(self.spark, self.name)

    def description(self) -> str | None:
        return self.spark.catalog.getTable(self.name).description

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        description: str | None = None,
        properties: Mapping[str, str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored data.

        `check` validates the written data before the swap and can raise to leave the table unchanged.
        The previous version stays readable for in-flight queries.
        """
        if self.exists():
            catalog.require_external(self.spark, self.name)
        folder = self._new_folder()
        properties = {
            "table_id": uuid4().hex,
            **(properties or {}),
            "partition_by": " ".join(partition_by),
        }
        definition = TableDefinition(
            f"{folder.path}/rows",
            rows.schema.json(),
            list(partition_by),
            description,
            properties,
        )
        try:
            rows.write.partitionBy(*partition_by).parquet(definition.folder)
            if check:
                check(self.spark.read.schema(rows.schema).parquet(definition.folder))
        except Exception:
            folder.delete()
            raise
        self._note(folder, definition)
        self.workspace.create_database(self.database)
        catalog.register(self.spark, self.name, definition)
        self._delete_own_folders(but_last=2)
        return self.spark.table(self.name)

    def rewrite(self, rows: DataFrame, **changed_properties: str) -> DataFrame:
        """Like `replace`, but preserve the table's partitioning, description, properties and ID."""
        properties = self.properties() | changed_properties
        return self.replace(
            rows, properties["partition_by"].split(), self.description(), properties
        )

    def create_if_absent(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if not self.exists():
            self.replace(rows, partition_by)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table if it does not exist."""
        if self.exists():
            self._insert(rows, overwrite=False)
        else:
            self.replace(rows, partition_by)

    def replace_partitions(self, rows: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions present in `rows`. This operation is idempotent."""
        if self.exists():
            self._insert(rows, overwrite=True)
        else:
            self.replace(rows, partition_by)

    def drop(self) -> None:
        """Drop the table, including its description and properties, if it exists."""
        if self.exists():
            catalog.unregister(self.spark, self.name)
            self._note(self._new_folder(), None)
            self._delete_own_folders(but_last=1)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        session = rows.sparkSession
        session.catalog.refreshTable(self.name)
        rows.select(session.table(self.name).columns).write.insertInto(
            self.name, overwrite
        )

    def _new_folder(self) -> OwnedFolder:
        return OwnedFolder(self.spark, f"{self.workspace.root}/tables/{self.name}")

    def _note(self, folder: OwnedFolder, definition: TableDefinition | None) -> None:
        """Persist the current table definition, or a tombstone if `definition` is None."""
        table_key = {
            "prefix": self.workspace.prefix,
            "database": self.database,
            "table": self.short_name,
        }
        metadata = {
            **table_key,
            "noted_at": time.time_ns(),
            "definition": definition and asdict(definition),
        }
        folder.write_text(_DEFINITION_FILE, json.dumps(metadata))
        self.workspace.own_folders[self.name].append(folder)

    def _delete_own_folders(self, but_last: int) -> None:
        folders = self.workspace.own_folders[self.name]
        while len(folders) > but_last:
            folders.pop(0).delete()
