"""Storage-agnostic directory operations using the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from pricewright.errors import StorageError


class OwnedFolder:
    """A directory with a unique random name. The package never deletes anything other than these directories."""

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.path = f"{parent}/{uuid4().hex}"

    def write_text(self, name: str, text: str) -> None:
        path, file_system = _resolve(self.spark, f"{self.path}/{name}")
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def delete(self) -> None:
        path, file_system = _resolve(self.spark, self.path)
        file_system.delete(path, True)

    def delete_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits. It must already exist."""
        path, file_system = _resolve(self.spark, self.path)
        file_system.deleteOnExit(path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    path, file_system = _resolve(spark, folder)
    return file_system.makeQualified(path).toString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    path, file_system = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    path, file_system = _resolve(spark, src)
    if not file_system.rename(path, _resolve(spark, dst)[0]):
        raise StorageError(f"could not rename {src} to {dst}")


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
