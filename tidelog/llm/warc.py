"""A content-addressed web archive.

The archive keeps the exact headers of every WARC record in one table and
every distinct payload once, under its SHA-256, in another. Records are put
together again by joining the two, and can be written as ordinary WARC files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelog.llm import common
from tidelog.operators.joins import broadcast_if_small
from tidelog.session import new_work_dir
from tidelog.sources.tables import load

# Smaller payloads are written in full each time: a reference would save nothing.
REVISIT_BYTES = 1000
CRAWLED_AT = "2025-03-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Archive:
    """headers: page_id, header, sha256; payloads: sha256, payload (both Parquet)."""

    headers: DataFrame
    payloads: DataFrame


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    return F.format_string("<urn:page:%d>", page_id)


def _header(crawled_at: str) -> Column:
    """WARC and HTTP headers of one record, up to the payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    url = F.regexp_replace(F.coalesce("url", F.format_string("urn:page:%d", "page_id")), r"[\x00-\x20]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))), _line("WARC-Date", F.lit(crawled_at)),
        _line("WARC-Target-URI", url), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(_line("WARC-Profile", F.lit(PROFILE)), _line("WARC-Refers-To", _record_id(F.col("refers_to")))))
        .otherwise(F.lit("")),
        _line("Content-Type", F.lit("application/http;msgtype=response")), _line("Content-Length", block.cast("string")),
        F.lit("\r\n"), http)


def write_archive(pages: DataFrame, path: str, crawled_at: str = CRAWLED_AT) -> Archive:
    """Archive pages (page_id, url, html) under `path`, a folder that is made here.

    The payload is the html in UTF-8; null counts as empty. Of records with
    one payload of at least 1000 bytes, that with the largest page_id is a
    response and the others are revisits of it; all other records are
    responses. Only digests and lengths are grouped, so a payload that very
    many pages share is never moved more than once.
    """
    html = F.coalesce("html", F.lit(""))
    rows = common.materialise(pages.select(
        "page_id", "url", F.octet_length(html).cast("long").alias("bytes"),
        F.sha2(html, 256).alias("sha256"), F.sha1(html.cast("binary")).alias("sha1")), "page-digests")
    shared = common.materialise(rows.groupBy("sha256").agg(
        F.max("page_id").alias("last"), F.count("*").alias("records")), "page-payloads")
    target = shared.filter("records > 1").select("sha256", F.col("last").alias("target"))
    refers = F.when((F.col("bytes") >= REVISIT_BYTES) & (F.col("target") != F.col("page_id")), F.col("target"))
    rows.join(target, "sha256", "left").withColumn("refers_to", refers) \
        .select("page_id", _header(crawled_at).alias("header"), "sha256").write.parquet(f"{path}/headers")
    kept = broadcast_if_small(shared.select(F.col("last").alias("page_id"), "sha256"))
    stored = pages.select("page_id", html.cast("binary").alias("payload")).join(kept, "page_id")
    verified = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a payload doesn't match its digest")).cast("binary"))
    stored.select("sha256", verified.alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")
    return read_archive(pages.sparkSession, path)


def read_archive(spark: SparkSession, path: str) -> Archive:
    return Archive(spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads"))


def records(archive: Archive) -> DataFrame:
    """Every record with its full payload: page_id, record_type, refers_to, header, payload."""
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return archive.headers.join(archive.payloads, "sha256").select(
        "page_id", field("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1), F.lit("")).cast("long").alias("refers_to"),
        field("WARC-Payload-Digest").alias("stated_digest"), "header", "payload")


def export_warc(archive: Archive, path: str) -> None:
    """Write the archive as gzipped WARC files; each record ends with two line breaks."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    records(archive).select(F.concat(F.col("header").cast("binary"), body).cast("string").alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and report each record with its payload's size and digest."""
    archive = write_archive(load(spark, data_dir, "pages"), new_work_dir(spark, "web-archive"))
    digest = F.sha1("payload")
    checked = F.when(F.concat(F.lit("sha1:"), digest) == F.col("stated_digest"), digest).otherwise(
        F.raise_error(F.lit("a payload read back doesn't match its record")))
    return records(archive).select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                   checked.alias("payload_digest"), "record_type", "refers_to")
