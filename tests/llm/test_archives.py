"""Tests for ARC to WARC conversion. Archives and addresses are synthetic, and some files are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, length

from pricewright.cli import main
from pricewright.llm.__main__ import JOB_GROUPS
from pricewright.llm.arc import read_arc
from pricewright.llm.arc_conversion import UNKNOWN_DATE, convert_arc
from pricewright.llm.warc import REVISIT_PROFILE, read_warc, with_originals, write_warc
from pricewright.sources.records import create_dataframe

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
# A payload that mimics ARC, WARC and HTTP header syntax and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = b"\nhttp://example.org/ 1.2.3.4 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\x00\n"


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode("latin-1") + block + b"\n"


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0 19960923142103 text/plain",
        b"1 0 Tests\nURL IP-address ...\n\n",
    ),
    record(
        "http://example.org/a b\xe9 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
    ),
    record(
        "dns:example.org 192.0.2.53 199611041421 text/dns",
        b"example.org. 60 IN A 192.0.2.1",
    ),
    record(
        "http://example.org/empty 192.0.2.1 19961399000000 no-type",
        b"HTTP/1.0 204 None\n\n",
    ),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19950101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Tests\nURL ...\n",
    ),
    record(
        "http://example.org/first 192.0.2.2 19950402023000 text/html 200 fac0 - 99 two.arc",
        HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
    ),
    *[
        record(
            "http://example.org/moved - 19950101000001 text/html 302 - http://example.org/ 7 two.arc",
            HTTP_HEADERS,
        )
    ]
    * 2,
]


@pytest.fixture
def crawl(tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (tmp_path / "arc/two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (tmp_path / "arc/empty.arc").touch()
    return tmp_path


def read_archive_members(warc_dir) -> list[bytes]:
    members = []
    for file in warc_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def test_parses_headers_using_preceding_version_block(spark, tmp_path):
    (tmp_path / "both.arc").write_bytes(b"".join(ARC_V2_RECORDS + ARC_V1_RECORDS))
    rows = sorted(read_arc(spark, str(tmp_path)).collect(), key=lambda row: row.offset)
    assert [row.offset for row in rows] == [
        len(b"".join((ARC_V2_RECORDS + ARC_V1_RECORDS)[:count])) for count in range(8)
    ]
    assert [row.version for row in rows] == [2] * 4 + [1] * 4
    assert (rows[1].checksum, rows[2].result_code, rows[2].location) == (
        "fac0",
        "302",
        "http://example.org/",
    )
    assert (rows[5].content_type, rows[5].http_headers, rows[5].payload) == (
        "text/html; charset=x",
        HTTP_HEADERS,
        ADVERSARIAL_PAYLOAD,
    )


def test_conversion_generates_warc_fields_and_preserves_payloads(
    spark, crawl, configure
):
    # The first capture's timestamp falls in this time zone's daylight saving gap.
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    report_df = convert_arc(spark, str(crawl / "arc"), str(crawl / "warc"))
    assert report_df.select("records", "damage").collect() == [(4, None)] * 2

    records = with_originals(
        read_warc(spark, str(crawl / "warc")), ["payload", "target_uri"]
    ).collect()
    assert sorted(
        (row.record_type, row.target_uri, row.date) for row in records if row.target_uri
    ) == [
        ("metadata", "filedesc://one.arc", "1996-09-23T14:21:03Z"),
        ("metadata", "filedesc://two.arc", "1995-01-01T00:00:00Z"),
        ("resource", "dns:example.org", "1996-11-04T14:21:00Z"),
        ("response", "http://example.org/empty", UNKNOWN_DATE),
        ("response", "http://example.org/first", "1995-04-02T02:30:00Z"),
        ("revisit", "http://example.org/a%20b%E9", "1996-11-04T14:21:03Z"),
        *[("revisit", "http://example.org/moved", "1995-01-01T00:00:01Z")] * 2,
    ]
    assert len({row.record_id for row in records}) == len(records)
    (revisit,) = (row for row in records if row.ip_address and row.original)
    assert (revisit.http_headers, revisit.payload, revisit.profile) == (
        HTTP_HEADERS,
        b"",
        REVISIT_PROFILE,
    )
    assert revisit.original == (ADVERSARIAL_PAYLOAD, revisit.refers_to_uri)
    assert (
        revisit.payload_digest
        == "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    source_uri = f"file:{crawl}/arc/one.arc#{len(ARC_V1_RECORDS[0])}"
    assert revisit.record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>"

    members = read_archive_members(crawl / "warc")
    assert len(members) == len(records) and members[0].startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    for member in members:
        header, body = member.split(b"\r\n\r\n", 1)
        assert header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        ) and body.endswith(b"\r\n\r\n")


def test_corrupt_archives_raise_or_are_reported(spark, crawl):
    (crawl / "arc/cut.arc").write_bytes(b"".join(ARC_V1_RECORDS)[:-9])
    (crawl / "arc/cut.arc.gz").write_bytes(gzip.compress(ARC_V2_RECORDS[0])[:20])
    (crawl / "arc/headless.arc").write_bytes(ARC_V1_RECORDS[1])
    with pytest.raises(PythonException, match="ArchiveError"):
        convert_arc(spark, str(crawl / "arc"), str(crawl / "warc"))

    options = [
        "--warc-folder",
        str(crawl / "warc"),
        "--min-revisit-bytes",
        "1",
        "--output",
        str(crawl / "report"),
    ]
    assert main(["convert_archives", str(crawl / "arc"), *options], JOB_GROUPS) == 0
    report_df = spark.read.parquet(str(crawl / "report"))
    corrupt_files = {
        row.file.rsplit("/", 1)[1]: row.records
        for row in report_df.collect()
        if row.damage
    }
    assert corrupt_files == {"cut.arc": 3, "cut.arc.gz": 0, "headless.arc": 0}
    assert (
        read_warc(spark, str(crawl / "warc")).filter("record_type = 'revisit'").count()
        == 2
    )


def test_edge_case_records_round_trip(spark, tmp_path):
    rows = [
        {"record_id": "<a>", "payload": b"x" * (17 << 20)},
        {"record_id": "<b>", "target_uri": "two\r\nlines"},
        {},
    ]
    records_df = create_dataframe(
        spark,
        rows,
        "record_id string, target_uri string, payload binary, member int, damage int",
    )
    write_warc(records_df, str(tmp_path / "odd"))
    actual = (
        read_warc(spark, str(tmp_path / "odd"))
        .select("record_id", "target_uri", length("payload"))
        .collect()
    )
    assert actual[1:] == [
        ("<a>", None, 17 << 20),
        ("<b>", "two  lines", 0),
        (None, None, 0),
    ]

    write_warc(records_df.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    records_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(id) AS record_id"
    )
    write_warc(
        records_df.mapInArrow(fail_first_attempt, records_df.schema),
        str(tmp_path / "warc"),
    )
    written_df = read_warc(spark, str(tmp_path / "warc")).filter("record_type IS NULL")
    assert written_df.agg(F.count("*"), countDistinct("record_id")).first() == (
        30_000,
        30_000,
    )


def test_detects_block_digest_mismatch(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"right").digest())
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\nwarc-block-digest: sha1:%s\ncontent-length: 5\n\nwrong" % digest
    )
    assert (
        "does not match" in read_warc(spark, str(tmp_path), strict=False).first().damage
    )
