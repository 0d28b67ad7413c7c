"""Log operators: compaction, retention, replay, numbering and log health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.bytes import octets
from ..schemas import ENVELOPE_COLUMNS
from .joins import broadcast_if_small, computed_once
from .running import offset_bucket, row_numbers, running, time_bucket

PARTITION_KEY = ["topic", "partition"]


def to_micros(value) -> int:
    """UTC microseconds of an ISO-8601 text or datetime (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.timestamp_micros(F.lit(to_micros(value)))


def record_size(df_key: str = "key", df_value: str = "value") -> Column:
    """Bytes a record occupies: key plus value lengths, null counted as 0."""
    return octets(F.col(df_key)) + octets(F.col(df_value))


def sized(archive: DataFrame) -> DataFrame:
    """One narrow row per record: its id, time and size, and whether key and
    value are null. Exact copies are dropped after the messages are reduced to
    these, so no message is shuffled."""
    return archive.select(*PARTITION_KEY, "offset", "timestamp", record_size().alias("size"),
                          F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value")).distinct()


# ------------------------------------------------------------ compaction

def compact_latest(records: DataFrame) -> DataFrame:
    """Last record per (topic, partition, key): the highest offset wins.

    Null keys give no row; a key whose last record has a null value (a
    delete) gives no row. Keys compare as exact bytes. max_by is a partial
    aggregate, so a hot key is combined map-side before the shuffle.
    Idempotent: compacting the output returns it unchanged. Exact copies of
    a record pick the same row, so the input may be a raw archive with
    copies; no dedupe shuffle is needed first.
    """
    latest = (records.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct(*ENVELOPE_COLUMNS), F.col("offset")).alias("r")))
    return latest.select("r.*").where(F.col("value").isNotNull())


def compaction_ratio(records: DataFrame) -> DataFrame:
    """Per partition: records, rows kept by compaction, ratio, null keys and
    keys dropped because their last value is a delete."""
    per_key = (records.where(F.col("key").isNotNull())
               .groupBy("topic", "partition", "key")
               .agg(F.max_by(F.col("value").isNull(), F.col("offset")).alias("deleted"),
                    F.count(F.lit(1)).alias("n")))
    keys = per_key.groupBy("topic", "partition").agg(
        F.sum(F.when(~F.col("deleted"), 1).otherwise(0)).cast("long").alias("kept"),
        F.sum(F.when(F.col("deleted"), 1).otherwise(0)).cast("long").alias("deletes"))
    totals = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).cast("long").alias("null_keys"))
    out = totals.join(keys, ["topic", "partition"], "left")
    return out.select(
        "topic", "partition", "records",
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        (F.coalesce(F.col("kept"), F.lit(0)) / F.col("records")).cast("double").alias("ratio"),
        "null_keys",
        F.coalesce(F.col("deletes"), F.lit(0)).cast("long").alias("deletes"))


# ------------------------------------------------------------ retention

def retain_by_age(records: DataFrame, as_of, max_age_ms: int) -> DataFrame:
    """Records with timestamp >= as_of - max_age_ms (boundary kept). Late
    records are judged by their own timestamp; the wall clock is not read.
    The predicate is a plain timestamp comparison, so it reaches the scan."""
    cutoff = F.timestamp_micros(F.lit(to_micros(as_of) - max_age_ms * 1000))
    return records.where(F.col("timestamp") >= cutoff)


def retain_by_bytes(records: DataFrame, max_bytes: int) -> DataFrame:
    """Newest records of each partition whose running size (key + value,
    newest first, including the record) stays within max_bytes.

    Sizes are non-negative, so once a record is dropped every older one is
    too: one first offset per partition, found from sizes alone, selects the
    messages. Exact copies in a raw archive are dropped among those.
    """
    sizes = running(sized(records), PARTITION_KEY, offset_bucket(), ["offset"], F.col("size"), "sum", "_newest",
                    descending=True)
    first = sizes.where(F.col("_newest") <= max_bytes).groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_first"))
    return records.join(computed_once(first), PARTITION_KEY).where(F.col("offset") >= F.col("_first")) \
        .select(*records.columns, record_size().alias("size")).distinct()


def _with_age_rule(records: DataFrame, configs: DataFrame, as_of) -> DataFrame:
    """Add whether the topic's retention time keeps a record (_time_ok), its byte limit (_rbytes), and whether it deletes at all (_del)."""
    cfg = configs.select(
        "topic",
        F.array_contains(F.transform(F.split("cleanup_policy", ","), lambda s: F.trim(s)), "delete").alias("_del"),
        F.col("retention_ms").alias("_rms"), F.col("retention_bytes").alias("_rbytes"))
    df = records.join(broadcast_if_small(cfg), "topic", "left").withColumn("_del", F.coalesce("_del", F.lit(False)))
    # Compared in whole milliseconds (as_of is a whole millisecond), so large
    # retention settings cannot overflow.
    cutoff_ms = F.lit(to_micros(as_of) // 1000) - F.col("_rms")
    return df.withColumn("_time_ok", ~F.col("_del") | (F.col("_rms") == -1) | (F.unix_millis("timestamp") >= cutoff_ms)).drop("_rms")


def apply_retention(records: DataFrame, configs: DataFrame, as_of, size: Column | None = None) -> DataFrame:
    """Mark each record with `kept` under its topic's settings.

    For topics whose cleanup_policy contains 'delete': a record survives the
    time rule when retention_ms = -1 or timestamp >= as_of - retention_ms;
    then, if retention_bytes != -1, only the newest survivors of each
    partition whose running size stays within retention_bytes are kept.
    Other topics keep everything. `size` is the bytes of a record, by default
    those of its key and value.
    """
    df = running(_with_age_rule(records, configs, as_of), PARTITION_KEY, offset_bucket(), ["offset"],
                 F.when(F.col("_time_ok"), record_size() if size is None else size).otherwise(F.lit(0)).cast("long"),
                 "sum", "_newest", descending=True)
    size_ok = ~F.col("_del") | (F.col("_rbytes") == -1) | (F.col("_newest") <= F.col("_rbytes"))
    return df.withColumn("kept", F.col("_time_ok") & size_ok).drop("_del", "_rbytes", "_time_ok", "_newest")


def retained(archive: DataFrame, configs: DataFrame, as_of, marked: DataFrame) -> DataFrame:
    """The messages that apply_retention keeps, given its `marked` rows without messages.

    In a partition the size limit drops a record and all older ones, so the
    smallest offset kept and the age rule select the messages.
    """
    first = marked.where("kept").groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_first"))
    return _with_age_rule(archive, configs, as_of).join(computed_once(first), PARTITION_KEY) \
        .where(F.col("_time_ok") & (F.col("offset") >= F.col("_first"))).select(*archive.columns)


def retention_preview(records: DataFrame, configs: DataFrame, as_of) -> DataFrame:
    """Per partition: total and deleted records and bytes, and the smallest
    offset kept, without deleting anything."""
    marked = apply_retention(sized(records), configs, as_of, F.col("size"))
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(~F.col("kept"), 1).otherwise(0)).cast("long").alias("deleted"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum(F.when(~F.col("kept"), F.col("size")).otherwise(0)).cast("long").alias("deleted_bytes"),
        F.min(F.when(F.col("kept"), F.col("offset"))).alias("first_kept_offset"))


# ------------------------------------------------------------ numbering, replay

def sequence_append(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Number new records per (topic, partition) in (timestamp, old offset)
    order, continuing after the existing maximum offset (0 when none)."""
    top = existing.groupBy("topic", "partition").agg(F.max("offset").alias("_max"))
    numbered = row_numbers(new.select("topic", "partition", F.col("offset").alias("old_offset"), "timestamp"),
                           PARTITION_KEY, time_bucket(), ["timestamp", "old_offset"], "_n")
    out = numbered.join(computed_once(top), PARTITION_KEY, "left")
    return out.select("topic", "partition", "old_offset",
                      (F.coalesce(F.col("_max") + 1, F.lit(0)) + F.col("_n") - 1).cast("long").alias("offset"))


def replay(records: DataFrame, topic: str, ranges: DataFrame | None = None,
           skip: int = 100, length: int = 1000) -> DataFrame:
    """Records of `topic` with start <= offset < end per partition, numbered
    `seq` 1, 2, ... in offset order within each partition.

    `ranges` (topic, partition, start, end) gives the ranges; by default
    start = smallest offset + skip and end = start + length. `records` may be a
    raw archive: exact copies are dropped, but only among the selected records.
    """
    recs = records.where(F.col("topic") == topic)
    if ranges is None:
        ranges = recs.groupBy("topic", "partition").agg((F.min("offset") + skip).alias("start")) \
            .withColumn("end", F.col("start") + length)
    sel = recs.join(computed_once(ranges), PARTITION_KEY).where(
        (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))).select(*ENVELOPE_COLUMNS).distinct()
    out = row_numbers(sel, PARTITION_KEY, offset_bucket(), ["offset"], "seq")
    return out.select(*ENVELOPE_COLUMNS, F.col("seq").cast("long"))


def first_offset_at(records: DataFrame, when) -> DataFrame:
    """Per (topic, partition): smallest offset with timestamp >= when."""
    return records.where(F.col("timestamp") >= _ts(when)).groupBy("topic", "partition") \
        .agg(F.min("offset").alias("start"))


def replay_from_time(records: DataFrame, topic: str, when) -> DataFrame:
    """Per partition of `topic`, every record from the first one stamped at
    or after `when`, including later records whose own time is older. Exact
    copies in a raw archive are dropped among the selected records."""
    recs = records.where(F.col("topic") == topic)
    starts = first_offset_at(recs, when)
    return recs.join(computed_once(starts), PARTITION_KEY) \
        .where(F.col("offset") >= F.col("start")) \
        .select("topic", "partition", "offset", "timestamp", "value").distinct()


# ------------------------------------------------------------ log health

def offset_gap_report(records: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct offsets of each partition."""
    offs = records.select("topic", "partition", "offset").distinct()
    prev = running(offs, PARTITION_KEY, offset_bucket(), ["offset"], F.col("offset"), "max", "_prev",
                   inclusive=False)
    gaps = prev.where(F.col("offset") > F.col("_prev") + 1)
    return gaps.select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("_prev") - 1).alias("missing"))


def late_records(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some smaller-offset record of their
    partition; behind_ms is the gap to the latest such earlier timestamp."""
    df = running(records.select("topic", "partition", "offset", "timestamp"), PARTITION_KEY, offset_bucket(),
                 ["offset"], F.unix_micros("timestamp"), "max", "_prev_max", inclusive=False)
    late = df.where(F.col("_prev_max") > F.unix_micros("timestamp"))
    return late.select("topic", "partition", "offset", "timestamp",
                       F.floor((F.col("_prev_max") - F.unix_micros("timestamp")) / 1000).cast("long")
                       .alias("behind_ms"))


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per partition: count, offset and time range, bytes, null keys/values."""
    return sized(records).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum(F.when(F.col("null_key"), 1).otherwise(0)).cast("long").alias("null_keys"),
        F.sum(F.when(F.col("null_value"), 1).otherwise(0)).cast("long").alias("null_values"))


def topic_partitions(configs: DataFrame, topics: DataFrame | None = None) -> DataFrame:
    """(topic, partition) for partitions 0..partitions-1 of configured topics."""
    cfg = configs if topics is None else configs.join(topics, "topic", "left_semi")
    return cfg.select("topic", F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"))


def partition_balance(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Records per configured partition, share of the topic, and skew
    (records / the topic's mean per partition)."""
    topics = records.select("topic").distinct()
    parts = topic_partitions(configs, topics).join(configs.select("topic", "partitions"), "topic")
    counts = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    df = parts.join(counts, ["topic", "partition"], "left").withColumn("records", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy("topic")
    total = F.sum("records").over(w)
    return df.select("topic", "partition", "records",
                     (F.col("records") / total).cast("double").alias("share"),
                     (F.col("records") / (total / F.col("partitions"))).cast("double").alias("skew"))


def hot_keys_top(records: DataFrame, k: int = 20, spread: int = 64) -> DataFrame:
    """The k keys with most records per topic (ties: smaller key bytes), with
    their share of all the topic's records (keyless included).

    Counting is a partial aggregate; the top-k is taken first inside `spread`
    hash slices of the keys and then across the small union of slice
    winners, so no task ever sorts all keys of a topic.
    """
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_all"))
    counts = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("key").asc()]
    slice_w = Window.partitionBy("topic", F.pmod(F.xxhash64("key"), F.lit(spread))).orderBy(*order)
    cand = counts.withColumn("_r", F.row_number().over(slice_w)).where(F.col("_r") <= k).drop("_r")
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order))) \
        .where(F.col("rank") <= k)
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), "key", "records",
        (F.col("records") / F.col("_all")).cast("double").alias("share"))


def header_key_usage(records: DataFrame) -> DataFrame:
    """Per (topic, header key): records carrying it, all occurrences, records
    repeating it, and elements with a null value."""
    per_rec = records.select("topic", "partition", "offset", F.explode("headers").alias("h")) \
        .groupBy("topic", "partition", "offset", F.col("h.key").alias("header_key")) \
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(F.when(F.col("h.value").isNull(), 1).otherwise(0)).alias("nulls"))
    return per_rec.groupBy("topic", "header_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").cast("long").alias("occurrences"),
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("repeated"),
        F.sum("nulls").cast("long").alias("null_values"))


def redelivery_report(records: DataFrame) -> DataFrame:
    """Values delivered as two or more records of a topic: copies, first and
    last (partition, offset), and the number of partitions involved.

    Values are compared by digest; each that repeats is fetched once, from
    its first record. `records` may be a raw archive with exact copies.
    """
    pos, digest = F.struct("partition", "offset"), F.unhex(F.sha2("value", 256))
    places = records.where(F.col("value").isNotNull()).select("topic", *PARTITION_KEY[1:], "offset", digest.alias("digest")).distinct()
    agg = places.groupBy("topic", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(pos).alias("first"), F.max(pos).alias("last"),
        F.size(F.collect_set("partition")).alias("partitions")).where(F.col("copies") >= 2)
    values = records.select("topic", F.col("partition").alias("_p"), F.col("offset").alias("_o"), "value")
    found = agg.join(values, (values["topic"] == agg["topic"]) & (F.col("_p") == F.col("first.partition")) & (F.col("_o") == F.col("first.offset"))) \
        .drop(values["topic"]).dropDuplicates(["topic", "digest"])
    return found.select(
        "topic", "value", "copies", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), F.col("last.partition").alias("last_partition"),
        F.col("last.offset").alias("last_offset"), F.col("partitions").cast("long"))


def topic_throughput_per_minute(records: DataFrame, size: Column | None = None) -> DataFrame:
    """Records and bytes per topic per UTC minute of record time. `size` is
    the bytes of a record, if key and value are no longer at hand."""
    us = F.unix_micros("timestamp")
    minute = F.timestamp_micros(us - F.pmod(us, F.lit(60_000_000)))
    return records.groupBy("topic", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(record_size() if size is None else size).cast("long").alias("bytes"))


def utc_day(col: str = "timestamp") -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def merge_compacted(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of records into a compacted table: per (topic,
    partition, key) the highest offset wins (a batch record never replaces a
    higher one). Deletes stay in the table as records without a value, so an
    older batch that is merged later can't bring a key back; `current_state`
    leaves them out. Idempotent."""
    both = table.select(*ENVELOPE_COLUMNS).unionByName(batch.select(*ENVELOPE_COLUMNS))
    latest = (both.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct(*ENVELOPE_COLUMNS), F.col("offset")).alias("r")))
    return latest.select("r.*")


def current_state(table: DataFrame) -> DataFrame:
    """A compacted table without its deleted keys."""
    return table.where(F.col("value").isNotNull())
