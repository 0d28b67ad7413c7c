"""Jobs that rewrite topics as a whole, and the history kept in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.order_json import decode_order_values
from ..operators import positions, profiles, repartitioning
from ..operators.joins import broadcast_if_small
from ..schemas import ENVELOPE_COLUMNS, RECORD_ID
from ..session import apply_defaults, new_work_dir
from ..sources import commits
from ..sources.tables import load, load_records, write_and_read, write_table


def topic_repartition_job(spark: SparkSession, data_dir: str, topic: str = "orders", target: str = "orders-wide", partitions: int = 24) -> DataFrame:
    """Write a topic with more partitions and commit where each consumer group goes on in it."""
    apply_defaults(spark)
    work = new_work_dir(spark, "repartition")
    records = load_records(spark, data_dir, "order_log").where(F.col("topic") == topic)
    moved = write_and_read(repartitioning.widened(records, target, partitions), f"{work}/{target}")
    current = positions.current_positions(load(spark, data_dir, "consumer_commits").where(F.col("topic") == topic))
    commits.save(repartitioning.moved_positions(moved, current, target, partitions), f"{work}/commits")
    return moved.select("source_partition", "source_offset", *ENVELOPE_COLUMNS)


def user_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every state that a user's profile has had, with its beginning and end."""
    apply_defaults(spark)
    records = load_records(spark, data_dir, "user_log", columns=["key", "timestamp", "value"])
    work = new_work_dir(spark, "profile-history")
    usable = write_and_read(profiles.usable_records(records, load(spark, data_dir, "schema_registry")), f"{work}/records")
    history = write_and_read(profiles.profile_history(usable), f"{work}/history")
    return history.select("topic", "partition", "key", *history.columns[3:])


def erase_users(archive: DataFrame, erased: DataFrame) -> DataFrame:
    """Drop records keyed by an erased user, and orders of theirs under any key.

    The value is decoded once, and the few erased keys are sent to the
    records; if they are many, the joins are shuffled and hot keys split.
    """
    decoded = decode_order_values(archive.select(*ENVELOPE_COLUMNS))
    owner = F.when(F.col("reason").isNull() & (F.col("user_id") != ""), F.encode("user_id", "UTF-8"))
    erased = broadcast_if_small(erased.select(F.col("key").alias("_erased")))
    return decoded.withColumn("_owner", owner).join(erased, F.col("key") == F.col("_erased"), "left_anti") \
        .join(erased, F.col("_owner") == F.col("_erased"), "left_anti").select(*ENVELOPE_COLUMNS)


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both archives without the users that were deleted, and report the records dropped per topic."""
    apply_defaults(spark)
    work = new_work_dir(spark, "erasure")
    users, placed = load(spark, data_dir, "user_log"), load(spark, data_dir, "order_log")
    erased = write_and_read(profiles.erased_keys(users.where(F.col("topic") == "users").select("partition", "offset", "key", "value")), f"{work}/erased")
    own = users.select(*ENVELOPE_COLUMNS).join(broadcast_if_small(erased), "key", "left_anti").select(*ENVELOPE_COLUMNS)
    kept = write_and_read(erase_users(placed, erased).unionByName(own).distinct(), f"{work}/archives", ["topic"]).select(*ENVELOPE_COLUMNS)
    count = lambda df, name: df.select(*RECORD_ID).distinct().groupBy("topic").agg(F.count("*").alias(name))
    before = count(placed.select(*RECORD_ID).unionByName(users.select(*RECORD_ID)), "records")
    write_table(before.join(count(kept, "kept"), "topic", "left").select(
        "topic", "records", (F.col("records") - F.coalesce("kept", F.lit(0))).alias("dropped")), f"{work}/report")
    return kept
