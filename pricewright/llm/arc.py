"""Reader for ARC, the web crawl archive format that preceded WARC.

A record is a space-separated header line followed by a content block whose byte length is the last header field.
The first record, whose URL starts with `filedesc:`, declares the version and thus the other records' fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.archive_files import (
    ArchiveError,
    Record,
    read_declared_bytes,
    read_records,
    sha1_digest,
    split_http,
)

# Crawlers left spaces in URLs and content types, so the pattern uses the date field as its anchor.
_COMMON_FIELDS = r"(?P<url>.+?) (?P<ip_address>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8,17}) (?P<content_type>.*?)"
_V2_FIELDS = (
    r"(?P<result_code>[0-9]+|-) (?P<checksum>\S+) (?P<location>.+) (?:[0-9]+|-) \S+"
)
HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>[0-9]+)"),
    2: re.compile(rf"{_COMMON_FIELDS} {_V2_FIELDS} (?P<length>[0-9]+)"),
}
_SCHEMA = (
    "offset bigint, version int, describes_file boolean, url string, ip_address string, captured_at timestamp_ntz, "
    "content_type string, result_code string, checksum string, location string, http_headers binary, "
    "payload binary, payload_bytes bigint, payload_digest string"
)


def read_arc(
    spark: SparkSession, path: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read plain or gzipped ARC files (version 1 or 2) from a path or glob, returning one row per record.

    `offset` is the record's start in the uncompressed file. Fields written as `-`, fields absent from
    version 1, and invalid dates are null. Non-UTF-8 header bytes are percent-encoded. Concatenated files
    are supported, and empty files yield no records. If `payloads` is false, payloads are omitted but their
    sizes and digests are still returned. See `read_records` for how corrupt files are handled.
    """
    return read_records(
        spark, path, partial(_parse_records, payloads=payloads), _SCHEMA, strict
    )


def _parse_records(stream: BinaryIO, payloads: bool) -> Iterator[Record]:
    version, position = None, 0
    for line in stream:
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        header = _decode_line(line.rstrip())
        is_version_block = header.startswith("filedesc:")
        if not (is_version_block or version):
            raise ArchiveError("the file does not begin with an ARC version block")

        # The length is the last field in both versions, so a version block can be read before its version is known.
        fields = _parse_header_fields(
            header, 1 if is_version_block else version, offset
        )
        block = read_declared_bytes(stream, int(fields["length"]))
        position += len(block)
        if is_version_block:
            version = _parse_version(block)
            fields = _parse_header_fields(header, version, offset)

        http_headers, payload = (
            split_http(block) if header[:4].lower() == "http" else (b"", block)
        )
        yield fields | {
            "offset": offset,
            "version": version,
            "describes_file": is_version_block,
            "captured_at": _parse_timestamp(fields["date"]),
            "http_headers": http_headers,
            "payload": payload if payloads else None,
            "payload_bytes": len(payload),
            "payload_digest": sha1_digest(payload),
        }


def _parse_header_fields(header: str, version: int, offset: int) -> Record:
    match = HEADER_PATTERNS[version].fullmatch(header)
    if not match:
        raise ArchiveError(
            f"no header line of version {version} at offset {offset}: {header[:80]!r}"
        )
    return {
        name: None if value in ("", "-") else value
        for name, value in match.groupdict().items()
    }


def _parse_version(block: bytes) -> int:
    match = re.match(rb"[0-9]{1,3}\b", block)
    if not match or int(match[0]) not in HEADER_PATTERNS:
        raise ArchiveError(f"unknown ARC version in {block[:40]!r}")
    return int(match[0])


def _parse_timestamp(digits: str) -> datetime | None:
    """Parse YYYYMMDDhhmmss in GMT, or return None if invalid. Some crawlers truncated it or added milliseconds."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        return None


def _decode_line(line: bytes) -> str:
    text = line.decode(errors="surrogateescape")
    return re.sub("[\udc80-\udcff]", lambda match: f"%{ord(match[0]) & 0xFF:02X}", text)
