"""Moving a topic to another number of partitions, with the places of its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .partitioning import keyed_or_round_robin
from .running import offset_bucket, row_numbers, running


def widened(records: DataFrame, target: str, partitions: int) -> DataFrame:
    """Records of one topic on topic `target`, with their source_partition and source_offset.

    Keys keep together by crc32; keyless records are spread by their position.
    Offsets count from 0 in the order of source offset and source partition,
    so the records of a source partition keep their order.
    """
    spread = F.col("partition").cast("long") + F.col("offset")
    moved = records.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value", F.lit(target).alias("topic"),
        keyed_or_round_robin(F.col("key"), spread, partitions).alias("partition"), "timestamp", "timestampType", "headers")
    return row_numbers(moved, ["partition"], offset_bucket("source_offset"), ["source_offset", "source_partition"], "_n") \
        .withColumn("offset", F.col("_n") - 1).drop("_n")


def moved_positions(moved: DataFrame, positions: DataFrame, target: str, partitions: int) -> DataFrame:
    """Where each group of `positions` (group_id, partition, next_offset) goes on in the widened topic.

    That is the smallest new offset of a record that it has not read, or the
    end of the new partition. New offsets rise with source offsets, so the
    first record at or after a position answers for all later ones: positions
    are laid between the records, and the smallest offset is carried back to
    them. No group is joined with records.
    """
    routes = moved.select("topic", "source_partition", "partition").distinct()
    groups = positions.select("group_id", F.lit(target).alias("topic")).distinct()
    known = positions.select("group_id", F.col("partition").alias("source_partition"), "next_offset")
    asks = groups.join(routes, "topic").join(known, ["group_id", "source_partition"], "left").select(
        "group_id", "source_partition", "partition", F.coalesce("next_offset", F.lit(-1)).alias("at"), F.lit(0).alias("is_record"))
    records = moved.select("source_partition", "partition", F.col("source_offset").alias("at"), F.lit(1).alias("is_record"), "offset")
    line = running(records.unionByName(asks, allowMissingColumns=True), ["source_partition", "partition"], offset_bucket("at"),
                   ["at", "is_record"], F.col("offset"), "min", "unread", descending=True)
    unread = line.where("is_record = 0").groupBy("group_id", "partition").agg(F.min("unread").alias("unread"))
    ends = moved.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    every = groups.select("group_id", "topic", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition"))
    return every.join(unread, ["group_id", "partition"], "left").join(ends, "partition", "left").select(
        "group_id", "topic", "partition", F.coalesce("unread", "end", F.lit(0)).cast("long").alias("next_offset"))
