"""Materializing intermediate results to shared storage, where they survive executor loss.

Results are written as Parquet, so that later reads benefit from column pruning and the
planner has accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import StorageError
from pricewright.sources.folders import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise StorageError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricewright-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, subdir: str) -> OwnedFolder:
    """Return a unique scratch directory in shared storage, namespaced by the Spark application ID."""
    return OwnedFolder(
        spark,
        f"{get_shared_folder(spark)}/pricewright/{spark.sparkContext.applicationId}/{subdir}",
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage. The files are kept until the application exits."""
    folder = new_scratch_folder(rows.sparkSession, "scratch")
    materialized_df = _write_and_reload(rows, folder)
    folder.delete_on_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit so long-running applications do not accumulate them."""
    folder = new_scratch_folder(rows.sparkSession, "scratch")
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.delete()


def _write_and_reload(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
