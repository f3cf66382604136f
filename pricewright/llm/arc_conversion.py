"""Convert legacy ARC files to WARC, adding the identifiers, timestamps, types and digests that ARC lacks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
    when,
)

from pricewright.llm.arc import read_arc
from pricewright.llm.frames import IntermediateTables, saved
from pricewright.llm.warc import HTTP_RESPONSE, find_revisits, with_revisits, write_warc

# WARC requires a date, so this placeholder is used when the ARC header's date is invalid.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str,
    *,
    precedence: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    strict: bool = True,
) -> DataFrame:
    """Write all ARC records to WARC files in a new directory; return `file`, `records` and `damage` per input file.

    Responses are deduplicated by payload if it has at least `min_revisit_bytes` bytes (by default, even
    if empty). The first by `precedence`, a sort order over the columns of `to_warc_records`, keeps its
    payload, and the rest become revisit records. One pass over the files finds duplicates from digests
    alone, and a second does the conversion.

    A corrupt file fails the job before anything is written. If `strict` is false, the records before the
    corruption are converted and the error is reported in `damage`. Repeated records are treated as
    separate captures with distinct ids.
    """
    with IntermediateTables() as intermediates:
        metadata = intermediates.save(
            read_arc(spark, arc_path, payloads=False, strict=strict)
        )
        revisits = intermediates.save(
            find_revisits(to_warc_records(metadata), precedence, min_revisit_bytes)
        )
        write_warc(
            with_revisits(
                to_warc_records(read_arc(spark, arc_path, strict=strict)), revisits
            ),
            warc_dir,
        )
        return saved(
            metadata.groupBy("file").agg(
                count("offset").alias("records"), F.max("damage").alias("damage")
            )
        )


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Map each record from `read_arc` to its WARC equivalent.

    A version block becomes `metadata`, a capture with HTTP headers a `response`, and any other capture
    a `resource`. The id is a name-based UUID of the file and offset, so it is stable across reruns.
    """
    is_http = length("http_headers") > 0
    record_type = (
        when(col("describes_file"), "metadata")
        .when(is_http, "response")
        .otherwise("resource")
    )
    # Use a cast because a format function would convert the timestamp_ntz through the session time zone.
    date = concat(
        replace(col("captured_at").cast("string"), lit(" "), lit("T")), lit("Z")
    )
    media_type = expr(
        "IF(contains(content_type, '/'), content_type, 'application/octet-stream')"
    )
    return arc_records.filter(col("damage").isNull()).select(
        record_type.alias("record_type"),
        _record_id(concat_ws("#", "file", "offset")).alias("record_id"),
        coalesce(date, lit(UNKNOWN_DATE)).alias("date"),
        coalesce(replace("url", lit(" "), lit("%20")), lit("about:blank")).alias(
            "target_uri"
        ),
        when(~col("ip_address").isin("0", "0.0.0.0"), col("ip_address")).alias(
            "ip_address"
        ),
        when(is_http, HTTP_RESPONSE).otherwise(media_type).alias("content_type"),
        "payload_digest",
        "payload_bytes",
        "http_headers",
        "payload",
    )


def _record_id(url: Column) -> Column:
    """Build the UUIDv5 of a URL: its SHA-1 in the URL namespace, with the version and variant bits set."""
    hex_digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), url.cast("binary")))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(hex_digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )
