"""Consumer-group read positions: commits, lag, resume and reset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .joins import broadcast_if_small
from .log_ops import _ts, first_offset_at, topic_partitions
from .running import offset_bucket, running

POSITION_KEY = ["group_id", "topic", "partition"]


def current_positions(commits: DataFrame) -> DataFrame:
    """Each group's position per (topic, partition): the next_offset of its
    latest commit by committed_at, ties to the larger next_offset (null, a
    reset to unset, ranks below any offset). Exact repeated commits collapse
    naturally. Returns group_id, topic, partition, next_offset, committed_at.
    """
    order = F.struct("committed_at", "next_offset")
    latest = commits.groupBy(*POSITION_KEY).agg(F.max_by(F.struct("next_offset", "committed_at"), order).alias("c"))
    return latest.select(*POSITION_KEY, F.col("c.next_offset").alias("next_offset"),
                         F.col("c.committed_at").alias("committed_at"))


def commit_positions(consumed: DataFrame, partitions: DataFrame, group_id: str) -> DataFrame:
    """Positions a group commits after reading `consumed`: largest offset read
    + 1 per partition; partitions in `partitions` (topic, partition) with
    nothing read stay unset (null)."""
    read = consumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    return partitions.join(read, ["topic", "partition"], "left").select(
        F.lit(group_id).alias("group_id"), "topic", F.col("partition").cast("int"), "next_offset")


def unread_by_group(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after one group's positions (topic, partition,
    next_offset); without a position, all records of the partition."""
    return records.join(broadcast_if_small(positions.select("topic", "partition", "next_offset")),
                        ["topic", "partition"], "left") \
        .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")


def advance_positions(read: DataFrame, positions: DataFrame, partitions: DataFrame, group_id: str) -> DataFrame:
    """The group's positions after reading `read`: the last offset plus 1 per
    partition. Where nothing was read the position stays as it was, and a
    partition that was never read stays unset."""
    known = partitions.select("topic", F.col("partition").cast("int")).unionByName(
        positions.select("topic", "partition")).distinct()
    old = positions.select("topic", "partition", F.col("next_offset").alias("_old"))
    return commit_positions(read, known, group_id).join(old, ["topic", "partition"], "left").select(
        *POSITION_KEY, F.coalesce("next_offset", "_old").alias("next_offset"))


def group_topics(commits: DataFrame) -> DataFrame:
    """(group_id, topic) pairs a group has committed for."""
    return commits.select("group_id", "topic").distinct()


def resume_from_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """For each group, the records of its committed topics it has not read:
    offset >= position, or every record when the position is unset/missing.
    Groups are independent, so a record appears once per group."""
    pos = current_positions(commits).select(*POSITION_KEY, "next_offset")
    gt = broadcast_if_small(group_topics(commits))
    df = records.select("topic", "partition", "offset").join(gt, "topic")
    df = df.join(broadcast_if_small(pos), POSITION_KEY, "left")
    return df.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))) \
        .select(*POSITION_KEY, "offset")


def _of_unread(records: DataFrame, positions: DataFrame, value: Column, how: str, out: str) -> DataFrame:
    """Add to each position (group_id, topic, partition, next_offset) the `how` of `value` over the records it has not read.

    Positions are laid between the records, and one running value from the
    end of each partition answers them all, so no group is joined with records.
    """
    asks = positions.select("topic", "partition", F.coalesce("next_offset", F.lit(-1)).alias("at"), F.lit(0).alias("is_record"),
                            F.struct("group_id", "next_offset").alias("ask"))
    line = records.select("topic", "partition", F.col("offset").alias("at"), F.lit(1).alias("is_record"), "timestamp") \
        .unionByName(asks, allowMissingColumns=True)
    found = running(line, ["topic", "partition"], offset_bucket("at"), ["at", "is_record"], value, how, out, descending=True)
    return found.where("is_record = 0").select("ask.group_id", "topic", "partition", "ask.next_offset", out)


def group_partitions(commits: DataFrame, configs: DataFrame) -> DataFrame:
    """Every configured partition of every topic a group has committed for."""
    return group_topics(commits).join(topic_partitions(configs), "topic")


def consumer_lag(records: DataFrame, commits: DataFrame, configs: DataFrame) -> DataFrame:
    """Per group and configured partition of its committed topics: position,
    end offset (largest offset + 1, null if empty) and lag (records at or
    after the position, or all records when unset). Commits for unknown
    topics or partitions are ignored."""
    pos = current_positions(commits).select(*POSITION_KEY, "next_offset")
    base = group_partitions(commits, configs).join(pos, POSITION_KEY, "left")
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    stats = _of_unread(records, base, F.col("is_record").cast("long"), "sum", "lag")
    return stats.join(ends, ["topic", "partition"], "left").select(
        *POSITION_KEY, "next_offset", "end_offset", "lag")


def consumer_time_lag(records: DataFrame, commits: DataFrame, as_of) -> DataFrame:
    """Per committed (group, topic, partition) of an existing partition: the
    oldest unread record's time and its age in whole seconds at `as_of`."""
    pos = current_positions(commits).select(*POSITION_KEY, "next_offset")
    existing = records.select("topic", "partition").distinct()
    pos = pos.join(existing, ["topic", "partition"], "left_semi")
    stats = _of_unread(records, pos, F.col("timestamp"), "min", "oldest_unread")
    age_us = F.unix_micros(_ts(as_of)) - F.unix_micros("oldest_unread")
    return stats.select(*POSITION_KEY, "oldest_unread",
                        F.floor(age_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"))


def positions_reset_to_time(records: DataFrame, configs: DataFrame, group_id: str, topic: str, when) -> DataFrame:
    """Positions that make a group re-read each partition of `topic` from the
    first record stamped at or after `when`; the end (largest offset + 1)
    when no record is that recent; null for partitions without records."""
    recs = records.where(F.col("topic") == topic)
    parts = topic_partitions(configs.where(F.col("topic") == topic))
    starts = first_offset_at(recs, when)
    ends = recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    return parts.join(starts, ["topic", "partition"], "left").join(ends, ["topic", "partition"], "left").select(
        F.lit(group_id).alias("group_id"), "topic", F.col("partition").cast("int"),
        F.coalesce("start", "end").alias("next_offset"))


def merge_positions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert commits into a positions table: the latest commit per (group,
    topic, partition) wins (ties to the larger next_offset); merging the
    same batch again gives the same table."""
    cols = [*POSITION_KEY, "next_offset", "committed_at"]
    return current_positions(existing.select(*cols).unionByName(batch.select(*cols)))


def group_lag_overview(lag: DataFrame) -> DataFrame:
    """Per group and topic, from consumer_lag rows: partitions, partitions
    without a position, total lag and the partition with the largest lag
    (smallest partition number on ties)."""
    return lag.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum(F.when(F.col("next_offset").isNull(), 1).otherwise(0)).cast("long").alias("unset"),
        F.sum("lag").cast("long").alias("total_lag"),
        F.max_by("partition", F.struct(F.col("lag"), -F.col("partition"))).alias("worst_partition"),
        F.max("lag").alias("worst_lag"))
