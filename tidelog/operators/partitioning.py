"""Choosing partitions for records the way message clients do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.hashing import crc32_partition, murmur2_partition
from .joins import broadcast_if_small
from ..session import new_work_dir
from ..sources.tables import write_and_read
from .running import row_numbers_by_range


def with_partition_count(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Attach each record's topic partition count (one row per topic,
    broadcast after a size check)."""
    return records.join(broadcast_if_small(configs.select("topic", F.col("partitions").alias("_parts"))), "topic")


def partition_by_key_crc32(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Target partition crc32(key) mod partitions for keyed records, and
    whether the stored partition matches."""
    df = with_partition_count(records.where(F.col("key").isNotNull()), configs)
    target = crc32_partition(F.col("key"), F.col("_parts"))
    return df.select("topic", "partition", "offset", target.alias("target")) \
        .withColumn("matches", F.col("target") == F.col("partition"))


def partition_by_key_murmur2(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Target partition of the Java client's default partitioner for keyed records."""
    df = with_partition_count(records.where(F.col("key").isNotNull()), configs)
    return df.select("topic", "partition", "offset", murmur2_partition(F.col("key"), F.col("_parts")).alias("target"))


def partition_audit(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Keyed records stored in a partition other than crc32(key) mod count."""
    df = with_partition_count(records.where(F.col("key").isNotNull()), configs)
    expected = crc32_partition(F.col("key"), F.col("_parts"))
    return df.select("topic", "partition", "offset", "key", expected.alias("expected")) \
        .where(F.col("expected") != F.col("partition"))


def partition_keyless(records: DataFrame, n: int) -> DataFrame:
    """Keyless records numbered 0, 1, ... by (timestamp, topic, partition,
    offset), spread round-robin: target = number mod n.

    The rows are numbered in ranges of even size, so no single task numbers
    all of them, not even when they were loaded within one second.
    """
    keyless = records.where(F.col("key").isNull()).select("topic", "partition", "offset", "timestamp")
    keyless = write_and_read(keyless, new_work_dir(records.sparkSession, "keyless"))
    numbered = row_numbers_by_range(keyless, [], ["timestamp", "topic", "partition", "offset"], "_n")
    return numbered.select("topic", "partition", "offset", (F.col("_n") - 1).cast("long").alias("row_id"),
                           F.pmod(F.col("_n") - 1, F.lit(n)).cast("int").alias("target"))


def keyed_or_round_robin(key: Column, seq: Column, partitions: int | Column) -> Column:
    """crc32(key) mod partitions, or seq mod partitions for a null key."""
    n = partitions if isinstance(partitions, Column) else F.lit(partitions)
    return F.when(key.isNotNull(), crc32_partition(key, n)).otherwise(F.pmod(seq, n.cast("long")).cast("int"))
