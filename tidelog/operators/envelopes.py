"""Envelopes: building records for a topic, headers, reports, dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.bytes import utf8_text
from ..schemas import RECORD_ID

HEADER_TYPE = "array<struct<key:string,value:binary>>"


def header(key: str, value: str | Column) -> Column:
    """One header element with a UTF-8 value."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.struct(F.lit(key).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value"))


def headers_literal(pairs: list[tuple[str, str]]) -> Column:
    return F.array(*[header(k, v) for k, v in pairs]).cast(HEADER_TYPE)


def headers_to_map(headers: Column) -> Column:
    """Header list -> map of key to UTF-8 text (invalid bytes become U+FFFD).

    When a key repeats, its last occurrence wins; a null value maps to null;
    null or empty header lists give a null map. Keys keep their case.
    """
    keys = F.transform(headers, lambda h: h["key"])
    last = F.filter(headers, lambda h, i: h["key"].isNotNull() & ~F.exists(
        F.slice(keys, i + 2, F.size(headers) - i - 1), lambda k: k.eqNullSafe(h["key"])))
    entries = F.transform(last, lambda h: F.struct(h["key"].alias("key"), utf8_text(h["value"]).alias("value")))
    return F.when(F.size(headers) > 0, F.map_from_entries(entries))


def report_label(topic: Column | str = "topic", partition: Column | str = "partition",
                 offset: Column | str = "offset") -> Column:
    """topic[partition]@offset, e.g. orders[1]@6."""
    t, p, o = (F.col(c) if isinstance(c, str) else c for c in (topic, partition, offset))
    return F.format_string("%s[%d]@%d", t, p, o)


def header_text(headers: Column) -> Column:
    """Headers in stored order as [k1="v1" k2="v2"]; '[]' when null or empty."""
    parts = F.transform(headers, lambda h: F.concat(
        F.coalesce(h["key"], F.lit("")), F.lit('="'), F.coalesce(utf8_text(h["value"]), F.lit("")), F.lit('"')))
    return F.concat(F.lit("["), F.coalesce(F.array_join(parts, " "), F.lit("")), F.lit("]"))


def message_report(records: DataFrame) -> DataFrame:
    """One report line per message: its label and its headers as text."""
    return records.select(*RECORD_ID, report_label().alias("report"), header_text(F.col("headers")).alias("header_text"))


def envelope_build(df: DataFrame, topic: str, key: Column | None, value: Column,
                   headers: Column | None = None) -> DataFrame:
    """Attach topic, optional key, value and headers to rows, keeping the
    source position as source_topic/source_partition/source_offset."""
    return df.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        value.cast("binary").alias("value"), F.lit(topic).alias("topic"),
        (headers if headers is not None else F.lit(None)).cast(HEADER_TYPE).alias("headers"))


def text_key(col: str) -> Column:
    """UTF-8 key from a text column; an empty text gives a null key."""
    return F.when(F.col(col) != "", F.encode(F.col(col), "UTF-8"))


# error, source-topic, source-partition and source-offset
DEAD_LETTER_HEADERS = 4


def dead_letters(rejects: DataFrame, dlq_topic: str = "orders-dlq", partition: int = 0) -> DataFrame:
    """Route rejected records to a dead-letter topic: same key, value and time,
    source headers (null as empty) followed by error, source-topic,
    source-partition and source-offset headers. The offset is the source's;
    publishing gives new ones in that order."""
    extra = F.array(header("error", F.col("reason")), header("source-topic", F.col("topic")),
                    header("source-partition", F.col("partition").cast("string")),
                    header("source-offset", F.col("offset").cast("string")))
    hdrs = F.concat(F.coalesce(F.col("headers"), F.array().cast(HEADER_TYPE)), extra)
    return rejects.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "key", "value", hdrs.alias("headers"),
        F.lit(dlq_topic).alias("topic"), F.lit(partition).cast("int").alias("partition"), "offset", "timestamp", "timestampType")
