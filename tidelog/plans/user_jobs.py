"""Jobs over users: form input, JSON documents and registry-framed Avro topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.bytes import utf8_text
from ..functions.hashing import crc32_partition
from ..functions.registry import encode_user_body, frame, pick_schema_id
from ..operators import envelopes, log_ops, positions, users
from ..operators.joins import broadcast_if_small
from ..operators.running import row_numbers, time_bucket
from ..schemas import ENVELOPE_COLUMNS, RECORD_ID, USER_FIELDS
from ..session import apply_defaults, new_work_dir
from ..sources import commits, topics
from ..sources.tables import load, load_records, write_and_read, write_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return load(spark, data_dir, "user_entries")


def _schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "schema_registry")


def _user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return load_records(spark, data_dir, "user_log")


def typed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the form entries; rejected entries go to a quarantine table."""
    typed = users.typed_ingest(_entries(spark, data_dir))
    work = new_work_dir(spark, "typed-ingest")
    typed = write_and_read(typed, f"{work}/typed")
    write_table(typed.where(F.col("reason").isNotNull()), f"{work}/quarantine")
    return typed.select("entry_id", *USER_FIELDS, "reason")


def _valid(spark, data_dir):
    return users.valid_users(users.typed_ingest(_entries(spark, data_dir)))


def avro_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.avro_encode(_valid(spark, data_dir))


def registry_encode_job(spark: SparkSession, data_dir: str, topic: str = "users") -> DataFrame:
    sid = pick_schema_id(_schemas(spark, data_dir), f"{topic}-value")
    return users.registry_encode(users.avro_encode(_valid(spark, data_dir)), sid)


def user_json_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_json_encode(_valid(spark, data_dir))


def user_json_decode_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return users.user_json_decode_strict(load(spark, data_dir, "user_documents"))


def avro_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.avro_decode(_user_records(spark, data_dir), 1)


def avro_resolve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.avro_resolve(_user_records(spark, data_dir), _schemas(spark, data_dir))


def registry_decode_job(spark: SparkSession, data_dir: str, mode: str = "reject") -> DataFrame:
    df = users.registry_decode(_user_records(spark, data_dir), _schemas(spark, data_dir), mode)
    return df.select(*RECORD_ID, "schema_id", *USER_FIELDS, "reason")


def bad_frame_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable user messages with raw bytes and reason."""
    df = users.registry_decode(_user_records(spark, data_dir), _schemas(spark, data_dir), "reject")
    bad = df.where(F.col("reason").isNotNull()).select(*RECORD_ID, F.col("value").alias("raw"), "reason")
    return write_and_read(bad, new_work_dir(spark, "frame-quarantine"))


def schema_resolution_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return users.schema_resolution_check(load(spark, data_dir, "schema_registry"))


def schema_version_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.schema_version_usage(_user_records(spark, data_dir), load(spark, data_dir, "schema_registry"))


def user_current_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the users topics, decode each key's last value and write the
    profile table (undecodable last values keep their reason)."""
    apply_defaults(spark)
    latest = log_ops.compact_latest(load(spark, data_dir, "user_log").select(*ENVELOPE_COLUMNS))
    dec = users.registry_decode(latest, _schemas(spark, data_dir), "reject")
    prof = dec.select("topic", utf8_text(F.col("key")).alias("user_id"), "offset", *USER_FIELDS, "reason")
    return write_and_read(prof, new_work_dir(spark, "user-profile"))


def users_avro_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode decodable user messages as sorted-key JSON on 'users-json'."""
    dec = users.registry_decode(_user_records(spark, data_dir), _schemas(spark, data_dir), "reject") \
        .where(F.col("reason").isNull())
    js = F.encode(F.to_json(F.struct("favorite_color", "favorite_number", "name")), "UTF-8")
    out = dec.select(F.col("topic").alias("source_topic"), "partition", F.col("offset").alias("source_offset"),
                     "key", F.lit("users-json").alias("topic"), js.alias("value"), "offset", "headers", "timestamp", "timestampType")
    written = topics.publish_to_archive(out, new_work_dir(spark, "users-json"), None, keep=("source_topic", "source_offset"))
    return written.select("source_topic", "partition", "source_offset", "key", "topic", "value")


def user_produce_job(spark: SparkSession, data_dir: str, topic: str = "users") -> DataFrame:
    """Validate form entries, encode valid ones as registry-framed Avro and
    append them to the users topic archive after its last offsets;
    rejected entries go to a quarantine table."""
    typed = users.typed_ingest(_entries(spark, data_dir))
    work = new_work_dir(spark, "user-produce")
    write_table(typed.where(F.col("reason").isNotNull()), f"{work}/quarantine")
    valid = users.valid_users(typed)
    sid = pick_schema_id(_schemas(spark, data_dir), f"{topic}-value")
    cfg = load(spark, data_dir, "topic_configs").select("topic", "partitions")
    key = F.encode(F.col("entry_id").cast("string"), "UTF-8")
    env = valid.withColumn("topic", F.lit(topic)).join(cfg, "topic").select(
        key.alias("key"),
        frame(sid, encode_user_body(F.col("name"), F.col("favorite_number"), F.col("favorite_color"))).alias("value"),
        "topic", crc32_partition(key, F.col("partitions")).alias("partition"), "entry_id",
        F.col("entered_at").alias("timestamp"), F.lit(0).alias("timestampType"),
        envelopes.headers_literal([("source", "signup-form")]).alias("headers"))
    existing = _user_records(spark, data_dir).where(F.col("topic") == topic)
    top = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_base"))
    numbered = row_numbers(env, ["topic", "partition"], time_bucket(), ["timestamp", "entry_id"], "_n") \
        .join(broadcast_if_small(top), ["topic", "partition"], "left")
    out = numbered.select("key", "value", "topic", "partition",
                          (F.coalesce("_base", F.lit(0)) + F.col("_n") - 1).cast("long").alias("offset"),
                          "timestamp", F.col("timestampType").cast("int"), "headers")
    return write_and_read(out.select(*ENVELOPE_COLUMNS), f"{work}/users-archive", ["topic"]) \
        .select(*ENVELOPE_COLUMNS)


def user_consume_job(spark: SparkSession, data_dir: str, group_id: str = "profile-cache",
                     topic_names=("users",), mode: str = "fail", commits_path: str | None = None) -> DataFrame:
    """Read the users topics from the group's positions, decode frames,
    report each message with its headers and commit the next positions.

    mode 'fail' aborts on the first undecodable frame; 'quarantine' writes
    such frames to a quarantine table and returns them with null fields.
    Positions are read from consumer_commits and from `commits_path`, and
    appended there, so the next run goes on where this one stopped. Deletions
    (null values) give no row but count as read.
    """
    work = new_work_dir(spark, "user-consume")
    commits_path = commits_path or f"{work}/commits"
    recs = _user_records(spark, data_dir).where(F.col("topic").isin(*topic_names))
    saved = commits.with_saved(load(spark, data_dir, "consumer_commits"), commits_path).where(
        (F.col("group_id") == group_id) & F.col("topic").isin(*topic_names))
    pos = write_and_read(positions.current_positions(saved), f"{work}/positions")
    dec = users.registry_decode(positions.unread_by_group(recs, pos), _schemas(spark, data_dir),
                                "fail" if mode == "fail" else "reject")
    dec = write_and_read(dec.select(*RECORD_ID, "value", *USER_FIELDS, "reason", "headers"), f"{work}/decoded")
    write_table(dec.where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason"), f"{work}/quarantine")
    cfg = load(spark, data_dir, "topic_configs").where(F.col("topic").isin(*topic_names))
    seen = positions.unread_by_group(load(spark, data_dir, "user_log").where(F.col("topic").isin(*topic_names))
                                     .select(*RECORD_ID), pos)
    commits.save(positions.advance_positions(seen, pos, log_ops.topic_partitions(cfg), group_id), commits_path)
    return dec.select(*RECORD_ID, envelopes.report_label().alias("report"), *USER_FIELDS,
                      envelopes.headers_to_map(F.col("headers")).alias("headers_map"))


def user_consume_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_consume_job for topics that hold undecodable frames."""
    return user_consume_job(spark, data_dir, mode="quarantine")
