"""Read and write WARC 1.1 files, and deduplicate payloads using revisit records.

A record is a row with one column for each of the `HEADER_FIELDS`, plus `http_headers` and `payload`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from pricewright import __version__
from pricewright.llm.archive_files import (
    ArchiveError,
    Record,
    read_declared_bytes,
    read_records,
    sha1_digest,
    split_http,
    write_records,
)
from pricewright.operators.joins import join_skewed

# Maps column names to WARC header fields, in write order.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 4

_FIELD_TO_COLUMN = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in HEADER_FIELDS),
        "http_headers binary, payload binary",
    ]
)
_LINE_BREAKS = re.compile("[\r\n]")


def write_warc(
    records: DataFrame, output_dir: str, level: int = COMPRESSION_LEVEL
) -> None:
    """Write each partition as a `.warc.gz` file starting with a `warcinfo` record. `output_dir` must not exist.

    Null or missing columns are omitted, and extra columns are ignored. The block digest and length are computed
    on write. Line breaks in header values are replaced with spaces. Empty input produces an empty archive.
    """
    warc_cols = [
        name
        for name in (*HEADER_FIELDS, "http_headers", "payload")
        if name in records.columns
    ]
    write_records(
        records.select(warc_cols), output_dir, ".warc.gz", _serialise_file, level
    )


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files matching a path or glob, with one row per record.

    Declared lengths and SHA-1 digests are validated. See `read_records` for how corrupt files are handled.
    """
    return read_records(spark, path, _parse_records, _SCHEMA, strict)


def find_revisits(
    records: DataFrame, precedence: Sequence[Column | str], min_payload_bytes: int
) -> DataFrame:
    """Return the `record_id` of each response with a duplicate payload, and the fields referencing its original.

    `records` needs `payload_bytes` instead of payloads. Among identical payloads of at least `min_payload_bytes`,
    the original is the first when ordered by `precedence` (nulls first), then by record id.
    """
    responses = records.filter(
        (col("record_type") == "response") & (col("payload_bytes") >= min_payload_bytes)
    )
    ranked = struct(
        struct(*precedence).alias("rank"), "record_id", "target_uri", "date"
    )
    payload_key = ["payload_digest", "payload_bytes"]
    payloads = responses.groupBy(payload_key).agg(
        F.min(ranked).alias("original"), count("*").alias("copies")
    )
    keys = responses.select(*payload_key, "record_id")
    duplicates = join_skewed(
        keys,
        payloads.filter("copies > 1"),
        payload_key,
        "inner",
        spread_by=["record_id"],
    )
    return duplicates.filter("record_id != original.record_id").select(
        "record_id",
        col("original.record_id").alias("refers_to"),
        col("original.target_uri").alias("refers_to_uri"),
        col("original.date").alias("refers_to_date"),
    )


def with_revisits(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Convert the duplicates from `find_revisits` to revisit records, keeping HTTP headers and payload digests."""
    is_revisit = col("refers_to").isNotNull()
    return records.join(revisits, "record_id", "left").withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "profile": when(is_revisit, REVISIT_PROFILE),
            "truncated": when(is_revisit, "length"),
            "payload": when(~is_revisit, col("payload")),
        }
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `original`, a struct of `columns` from the record a revisit refers to. It is null for other records."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.filter(~is_revisit)
        .select("record_id", struct(*columns))
        .toDF("refers_to", "original")
    )
    base_df = records.drop("original")
    resolved = join_skewed(
        base_df.filter(is_revisit), originals, ["refers_to"], spread_by=["record_id"]
    )
    return base_df.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _serialise_file(records: Iterator[Record]) -> Iterator[bytes]:
    for index, record in enumerate(records):
        if index == 0:
            yield _serialise_record(_build_warcinfo_record(record))
        yield _serialise_record(record)


def _build_warcinfo_record(first_record: Record) -> Record:
    """Build the `warcinfo` record. Its id and date derive from the first record, so task retries are deterministic."""
    return {
        "record_type": "warcinfo",
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'warcinfo:{first_record.get("record_id")}').urn}>",
        "date": first_record.get("date"),
        "content_type": "application/warc-fields",
        "payload": f"software: pricewright {__version__}\r\nformat: WARC File Format 1.1\r\n".encode(),
    }


def _serialise_record(record: Record) -> bytes:
    block = (record.get("http_headers") or b"") + (record.get("payload") or b"")
    header_items = (
        (field, record.get(column)) for column, field in HEADER_FIELDS.items()
    )
    fields = [
        f"{field}: {_LINE_BREAKS.sub(' ', value)}"
        for field, value in header_items
        if value is not None
    ]
    lines = [
        "WARC/1.1",
        *fields,
        f"WARC-Block-Digest: {sha1_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a record begins with {line[:40]!r}")
        fields = _parse_header_fields(stream)
        if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
            raise ArchiveError(f"{fields.get('record_id')} declares no length")
        block = read_declared_bytes(stream, int(fields["content-length"]))
        is_http = fields.get("content_type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)

        _verify_digest(fields, "warc-block-digest", block)
        if (
            fields.get("record_type") in ("response", "resource")
            and "truncated" not in fields
        ):
            _verify_digest(fields, "payload_digest", payload)
        header_values = {column: fields.get(column) for column in HEADER_FIELDS}
        yield header_values | {"http_headers": http_headers, "payload": payload}


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, keyed by column name or, if unmapped, lowercase field name."""
    fields, name = {}, None
    for line in stream:
        if line.isspace():
            return fields
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            field, _, value = text.partition(":")
            name = _FIELD_TO_COLUMN.get(field.lower(), field.lower())
            fields[name] = value.strip()
    raise ArchiveError("the file ends inside a header")


def _verify_digest(fields: dict[str, str], digest_field: str, content: bytes) -> None:
    expected = fields.get(digest_field, "")
    if re.fullmatch("sha1:[A-Z2-7]{32}", expected) and expected != sha1_digest(content):
        raise ArchiveError(
            f"{fields.get('record_id')} does not match its {digest_field}"
        )
