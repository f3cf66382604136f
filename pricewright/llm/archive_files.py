"""Read and write web archive files through Spark, so that any storage backend works and task retries are safe."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.errors import PricewrightError
from pricewright.llm.arrays import MAX_BATCH_BYTES
from pricewright.llm.frames import Batches
from pricewright.sources.folders import matching_paths, rename

Record = dict[str, Any]

_GZIP_MAGIC = b"\x1f\x8b"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_HTTP_HEADERS = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)
_RECORDS_PER_BATCH = 4096


class ArchiveError(PricewrightError):
    """Raised when an archive's structure or content does not match its headers."""


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in web archive format: `sha1:<Base32 value>`."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (with the status line) and raw payload. Non-HTTP data is all payload."""
    headers = _HTTP_HEADERS.match(block)
    return (headers[0], block[headers.end() :]) if headers else (b"", block)


def read_declared_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes in chunks, so that a corrupt length cannot allocate more than the file holds."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, MAX_BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"a record declares {length} bytes, but only {length - remaining} follow"
        )
    return b"".join(chunks)


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[Record]],
    schema: str,
    strict: bool,
) -> DataFrame:
    """Read records from each plain or gzipped file using `parse`, adding the `file` and `damage` columns.

    Each file is loaded into memory as stored, so it must be under 2 GB, and is decompressed record by record.
    Corruption fails the job. If `strict` is false, the rest of that file is skipped instead, and one row is
    emitted with only `file` and the error message in `damage`.
    """
    output_schema = StructType.fromDDL(f"file string, {schema}, damage string")
    arrow_schema = to_arrow_schema(output_schema)

    def iter_records(batches: Batches) -> Iterator[Record]:
        for batch in batches:
            for file, content_scalar in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                content = content_scalar.as_py()
                stream = (
                    gzip.open(io.BytesIO(content))
                    if content.startswith(_GZIP_MAGIC)
                    else io.BytesIO(content)
                )
                try:
                    yield from ({"file": file, **record} for record in parse(stream))
                except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    if strict:
                        raise ArchiveError(f"{file}: {error}") from error
                    yield {"file": file, "damage": str(error)}

    def parse_batches(batches: Batches) -> Batches:
        for records in _batch_by_size(
            iter_records(batches), lambda record: len(record.get("payload") or b"")
        ):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_batches, output_schema)
    )


def write_records(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    serialise: Callable[[Iterator[Record]], Iterator[bytes]],
    compression_level: int,
) -> None:
    """Serialise each partition to a file in a new directory, compressing each record as a separate gzip member.

    Spark's text writer passes bytes through and commits a task's file exactly once, but it appends a
    separator to every row. A gzip member ends with the most significant byte of its uncompressed size, which
    is zero below 16 MiB, so that byte doubles as the separator; a larger member is followed by an empty one.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record, compression_level, wbits=zlib.MAX_WBITS + 16)
        return (compressed + _EMPTY_MEMBER if compressed[-1] else compressed)[:-1]

    def compress_batches(batches: Batches) -> Batches:
        slices = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        records = serialise(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        )
        for members in _batch_by_size(map(compress_record, records), len):
            yield pa.record_batch({"member": members})

    compressed_df = df.mapInArrow(compress_batches, "member binary").select(
        col("member").cast("string")
    )
    compressed_df.write.text(output_dir, compression="none", lineSep="\0")
    for part_file in matching_paths(df.sparkSession, f"{output_dir}/part-*.txt"):
        rename(df.sparkSession, part_file, part_file.removesuffix(".txt") + suffix)


def _batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= MAX_BATCH_BYTES or len(batch) == _RECORDS_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
