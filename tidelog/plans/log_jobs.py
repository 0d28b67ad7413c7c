"""Jobs over the topic archives: dedupe, compaction, retention, replay, health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.order_json import decode_order_values
from ..operators import envelopes, log_ops, partitioning, sketches
from ..schemas import ENVELOPE_COLUMNS
from ..session import apply_defaults, new_work_dir
from ..sources import topics
from ..sources.tables import load, load_records, records, union_all, write_and_read, write_table

AS_OF = "2025-03-31T00:00:00Z"


def _orders(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    apply_defaults(spark)
    return load_records(spark, data_dir, "order_log", columns=columns)


def _users(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    apply_defaults(spark)
    return load_records(spark, data_dir, "user_log", columns=columns)


def _both(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    apply_defaults(spark)
    return load_records(spark, data_dir, "order_log", "user_log", columns=columns)


def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "topic_configs")


def archive_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both archives with each record once and return the written table."""
    apply_defaults(spark)
    archive = union_all(load(spark, data_dir, "order_log"), load(spark, data_dir, "user_log"))
    out = new_work_dir(spark, "archive-dedupe")
    return write_and_read(records(archive).select(*ENVELOPE_COLUMNS), out, ["topic"]).select(*ENVELOPE_COLUMNS)


def _raw(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Archive rows as stored, copies included (for idempotent operators)."""
    apply_defaults(spark)
    return union_all(*[load(spark, data_dir, n).select(*ENVELOPE_COLUMNS) for n in names])


def compact_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the users topics: last record per key."""
    return log_ops.compact_latest(_raw(spark, data_dir, "user_log"))


def compaction_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.compaction_ratio(_users(spark, data_dir))


def retain_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records newer than one day before the end of March 2025."""
    return log_ops.retain_by_age(_orders(spark, data_dir), AS_OF, 86_400_000).select(*ENVELOPE_COLUMNS)


def retain_by_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest order records of each partition within 200,000 bytes."""
    return log_ops.retain_by_bytes(_raw(spark, data_dir, "order_log"), 200_000).select(*ENVELOPE_COLUMNS, "size")


def retention_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.retention_preview(_raw(spark, data_dir, "order_log", "user_log"), _configs(spark, data_dir), AS_OF)


def log_retention_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Apply each topic's retention settings as of `as_of`: write the
    retained table and a per-partition report of deleted records; return
    the retained table."""
    archive, configs, work = _raw(spark, data_dir, "order_log", "user_log"), _configs(spark, data_dir), new_work_dir(spark, "retention")
    marked = write_and_read(log_ops.apply_retention(log_ops.sized(archive), configs, as_of, F.col("size")), f"{work}/marked")
    report = marked.groupBy("topic", "partition").agg(
        F.sum(F.when(~F.col("kept"), 1).otherwise(0)).cast("long").alias("deleted"),
        F.count(F.lit(1)).alias("records"))
    write_table(report, f"{work}/report")
    kept = log_ops.retained(archive, configs, as_of, marked).distinct()
    return write_and_read(kept, f"{work}/retained", ["topic"]).select(*ENVELOPE_COLUMNS)


def log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every topic whose cleanup policy includes 'compact' and write
    the compacted table; other topics are left as they are."""
    recs = _raw(spark, data_dir, "order_log", "user_log")
    compact_topics = _configs(spark, data_dir).where(
        F.array_contains(F.transform(F.split("cleanup_policy", ","), lambda s: F.trim(s)), "compact")) \
        .select("topic")
    compacted = log_ops.compact_latest(recs.join(compact_topics, "topic", "left_semi"))
    out = new_work_dir(spark, "compacted")
    return write_and_read(compacted.select(*ENVELOPE_COLUMNS), out, ["topic"]).select(*ENVELOPE_COLUMNS)


def sequence_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber order records from 2025-03-20 on as a batch appended after
    the earlier records."""
    recs = _orders(spark, data_dir, ["timestamp"])
    cut = F.timestamp_micros(F.lit(log_ops.to_micros("2025-03-20T00:00:00Z")))
    return log_ops.sequence_append(recs.where(F.col("timestamp") < cut), recs.where(F.col("timestamp") >= cut))


def replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.replay(_raw(spark, data_dir, "order_log"), "orders")


def replay_from_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.replay_from_time(_raw(spark, data_dir, "order_log"), "orders", "2025-03-20T00:00:00Z")


def offset_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.offset_gap_report(_both(spark, data_dir, ["offset"]))


def late_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.late_records(_orders(spark, data_dir, ["timestamp"]))


def topic_partition_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.topic_partition_summary(_raw(spark, data_dir, "order_log", "user_log"))


def partition_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.partition_balance(_orders(spark, data_dir, ["offset"]), _configs(spark, data_dir))


def hot_keys_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.hot_keys_top(_orders(spark, data_dir, ["key"]), 20)


def header_key_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.header_key_usage(_both(spark, data_dir, ["headers"]))


def redelivery_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.redelivery_report(_raw(spark, data_dir, "order_log"))


def topic_throughput_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_ops.topic_throughput_per_minute(_both(spark, data_dir))


def distinct_keys_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_keys_approx(_both(spark, data_dir, ["key"]))


def message_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.message_size_quantiles(_raw(spark, data_dir, "order_log", "user_log"))


def hot_keys_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.hot_keys_approx(_orders(spark, data_dir, ["key"]))


def message_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.message_report(_orders(spark, data_dir, ["headers"]))


def headers_to_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _orders(spark, data_dir, ["headers"])
    return recs.select("topic", "partition", "offset", envelopes.headers_to_map(F.col("headers")).alias("headers_map"))


def envelope_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-wrap decodable order records for topic 'orders-v2', keyed by order id."""
    dec = decode_order_values(_orders(spark, data_dir).where(F.col("value").isNotNull())) \
        .where(F.col("reason").isNull())
    return envelopes.envelope_build(dec, "orders-v2", envelopes.text_key("order_id"), F.col("value"),
                                    envelopes.headers_literal([("source", "rebuild")]))


def topic_subscribe_job(spark: SparkSession, data_dir: str, names=("orders", "users")) -> DataFrame:
    """All records of the listed topics from both archives, as one envelope set."""
    apply_defaults(spark)
    archive = union_all(load(spark, data_dir, "order_log"), load(spark, data_dir, "user_log"))
    return records(topics.subscribe_archive(archive, list(names)))


def topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy topic 'orders' to 'orders-copy' (same key, value, headers and
    partition) through the archive sink, and return the target read back."""
    recs = _orders(spark, data_dir).where(F.col("topic") == "orders")
    out = new_work_dir(spark, "topic-archive")
    return topics.publish_to_archive(recs.withColumn("topic", F.lit("orders-copy")), out)


def partition_by_key_crc32_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partitioning.partition_by_key_crc32(_orders(spark, data_dir, ["key"]), _configs(spark, data_dir))


def partition_by_key_murmur2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partitioning.partition_by_key_murmur2(_orders(spark, data_dir, ["key"]), _configs(spark, data_dir))


def partition_keyless_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partitioning.partition_keyless(_orders(spark, data_dir, ["key", "timestamp"]), 6)


def partition_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return partitioning.partition_audit(_both(spark, data_dir, ["key"]), _configs(spark, data_dir))


def compacted_table_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compacted users table from records below each partition's
    approximate median offset, then upsert the remaining records into it (twice, to show
    the merge is idempotent); deletes remove keys."""
    from ..sources.snapshots import SnapshotTable
    recs = _users(spark, data_dir)
    med = recs.groupBy("topic", "partition").agg(F.percentile_approx("offset", 0.5).alias("_median"))
    split = recs.join(med, ["topic", "partition"])
    older = split.where(F.col("offset") < F.col("_median")).drop("_median")
    batch = split.where(F.col("offset") >= F.col("_median")).drop("_median")
    table = SnapshotTable(spark, new_work_dir(spark, "compacted-table"))
    table.replace(log_ops.merge_compacted(older.limit(0), older))
    for _ in range(2):
        table.replace(log_ops.merge_compacted(table.read(), batch))
    return log_ops.current_state(table.read()).select(*ENVELOPE_COLUMNS)
