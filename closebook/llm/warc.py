"""Write, index and read web archives (WARC, ISO 28500).

An archive gzipped as a single stream is not splittable: one task must read it from the start.
Normalising rewrites it with one gzip member per record and a sidecar index of their offsets. This
allows random access to any record, and lets any number of tasks read the file in parallel.

Tasks open the archives through Arrow, which supports local files, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import string
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.bloom import split_by_bloom_filter
from closebook.llm.expressions import bind, text_or_empty
from closebook.llm.tasks import map_values
from closebook.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    fetch_members,
    normalise_file,
)
from closebook.operators.joins import lookup_join, stack
from closebook.runtime import materialize
from closebook.sources.files import StoragePath

UNKNOWN_DATE = datetime(1970, 1, 1)
INDEX_SCHEMA = (
    "offset bigint, length bigint, record_id string, record_type string, url string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = UNKNOWN_DATE,
    quickly: bool = False,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``), as one gzip stream per task.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads are deduplicated: the page
    with the lowest id becomes a response record and the rest become revisit records that refer to
    it. Null ids sort last, the URL breaks ties, and exact duplicates of the response row are also
    written as responses. A null URL is written as ``about:blank``. ``output_dir`` must not exist.
    ``quickly`` uses the fastest compression level, which suits archives that are normalised next.
    """
    url = _escape_whitespace(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    )
    page_id = F.col("page_id")
    captures = pages.select(
        F.struct(page_id.isNull().alias("unnamed"), page_id, url.alias("url")).alias(
            "page"
        ),
        text_or_empty("html").alias("payload"),
        F.sha1(text_or_empty("html")).alias("sha1"),
    )
    # Only pages with a duplicate payload need the join, so at most those candidates are shuffled.
    originals = materialize(
        captures.groupBy("sha1")
        .agg(F.min("page").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    candidates, misses = split_by_bloom_filter(captures, originals, "sha1")
    records = stack([misses, lookup_join(candidates, originals, ["sha1"])]).select(
        _build_record(captured_at)
    )
    level = "BEST_SPEED" if quickly else "DEFAULT_COMPRESSION"
    writer = records.write.option("zlib.compress.level", level)
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite all ``*.gz`` archives under ``source`` into ``target``, and return their index.

    Relative paths, record bytes and record order are preserved. An archive may consist of one or
    more gzip streams, and may have no records. A truncated or non-WARC file fails the job, and no
    output is committed for it. The job is idempotent.
    """
    source_uri, target_uri = (
        f"{StoragePath(spark, path).uri}/" for path in (source, target)
    )
    if target_uri.startswith(source_uri):
        raise ValueError("The target must lie outside the source folder.")
    reader = spark.read.options(pathGlobFilter="*.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(source).select("_metadata.file_path")

    def normalise(uri: pa.StringScalar) -> int:
        stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", uri.as_py().removeprefix(source_uri))
        return normalise_file(uri.as_py(), f"{target_uri}{stem}.warc.gz", level)

    StoragePath(spark, target).make_folder()
    repartitioned = files.repartition(max(files.count(), 1))
    counts = repartitioned.select(
        map_values(F.col("file_path"), lambda: normalise, "bigint")
    )
    counts.write.format("noop").mode("append").save()
    return read_index(spark, target)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives, adding each row's ``archive`` path."""
    reader = spark.read.options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", recursiveFileLookup=True
    )
    index_path = F.col("_metadata.file_path")
    archive = F.left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    return reader.json(archive_dir, INDEX_SCHEMA, mode="FAILFAST").withColumn(
        "archive", archive
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the ``header`` text and binary ``block`` of each indexed record.

    Only those byte ranges are read, so filter the index first to fetch a few records.
    """
    byte_ranges = index.select("archive", "offset", "length")
    records = byte_ranges.mapInArrow(fetch_members, "header binary, block binary")
    return records.withColumn("header", F.col("header").cast("string"))


def read_pages(index: DataFrame) -> DataFrame:
    """Read the response and revisit records in the index.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id), and the
    ``payload`` with its ``payload_bytes`` and base32 SHA-1 ``payload_digest``. A response's size
    and digest are computed from its payload. A revisit has no payload, so the original's size and
    digest are taken from its headers. Page ids are null unless :func:`write_pages` wrote the file.
    """
    header = F.col("header")
    block = F.col("block")
    payload = F.col("payload")
    record_type = _extract_header_field(header, "WARC-Type")
    http_header = F.substring_index(block.cast("string"), "\r\n\r\n", 1)
    body = F.substr(block, F.octet_length("http_header") + 5)
    declared_bytes = _extract_header_field(
        F.col("http_header"), "Content-Length"
    ).try_cast("long")
    declared_digest = F.substring_index(
        _extract_header_field(header, "WARC-Payload-Digest"), ":", -1
    )
    return (
        read_records(index.where(F.col("record_type").isin("response", "revisit")))
        .withColumn("http_header", http_header)
        .withColumn("payload", F.when(record_type == "response", body))
        .select(
            _extract_header_field(header, "Page-ID").try_cast("long").alias("page_id"),
            _extract_header_field(header, "WARC-Target-URI").alias("url"),
            record_type.alias("record_type"),
            _extract_header_field(header, "Refers-To-Page-ID")
            .try_cast("long")
            .alias("refers_to"),
            "payload",
            F.coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
            F.coalesce(_hex_to_base32(F.sha1(payload)), declared_digest).alias(
                "payload_digest"
            ),
        )
    )


def _build_record(captured_at: datetime) -> Column:
    page = F.col("page")
    payload = F.col("payload")
    sha1 = F.col("sha1")
    original = F.when(F.col("first") != page, F.col("first"))
    is_revisit = original.isNotNull()
    date = F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")

    def build_record_id(page_key: Column) -> Column:
        digest = F.md5(F.concat(page_key.cast("string"), sha1))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(payload)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(sha1)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_build_header("WARC/1.1", warc_fields), http_header, body)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _extract_header_field(header: Column, name: str) -> Column:
    return F.nullif(
        F.regexp_extract(header, rf"\n(?i){name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _escape_whitespace(url: Column) -> Column:
    """Percent-encode whitespace that could terminate a header field or inject another."""
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, ten hex digits (eight in base32) at a time."""

    def convert(digest: Column) -> Column:
        parts = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    letters = string.ascii_uppercase
    return F.translate(
        bind(sha1, convert), string.digits + letters[:22], letters + "234567"
    )
