"""Jobs over consumer-group positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import log_ops, positions
from ..operators.joins import broadcast_if_small
from ..session import apply_defaults, new_work_dir
from ..sources import commits as commit_log
from ..sources.snapshots import SnapshotTable
from ..sources.tables import load, load_records, write_and_read


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return load(spark, data_dir, "consumer_commits")


def commit_positions_job(spark: SparkSession, data_dir: str, group_id: str = "billing") -> DataFrame:
    """Positions group 'billing' commits after reading the order topics up to
    2025-03-15; written to a positions table and returned."""
    apply_defaults(spark)
    names = ["orders", "orders-backfill"]
    recs = load_records(spark, data_dir, "order_log", columns=["timestamp"]).where(F.col("topic").isin(*names))
    consumed = recs.where(F.col("timestamp") < F.timestamp_micros(F.lit(log_ops.to_micros("2025-03-15T00:00:00Z"))))
    parts = log_ops.topic_partitions(load(spark, data_dir, "topic_configs").where(F.col("topic").isin(*names)))
    out = positions.commit_positions(consumed, parts, group_id)
    return write_and_read(out, new_work_dir(spark, "positions"))


def current_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.current_positions(_commits(spark, data_dir))


def consumer_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = _commits(spark, data_dir)
    recs = load_records(spark, data_dir, "order_log", "user_log", columns=["timestamp"])
    return positions.consumer_lag(recs, commits, load(spark, data_dir, "topic_configs"))


def consumer_time_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = _commits(spark, data_dir)
    recs = load_records(spark, data_dir, "order_log", "user_log", columns=["timestamp"])
    return positions.consumer_time_lag(recs, commits, "2025-03-31T00:00:00Z")


def resume_from_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = _commits(spark, data_dir)
    return positions.resume_from_positions(load_records(spark, data_dir, "order_log", columns=["offset"]), commits)


def positions_reset_to_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New positions for group 'billing' re-reading 'orders' from 2025-03-10,
    written as commits and returned."""
    apply_defaults(spark)
    recs = load_records(spark, data_dir, "order_log", columns=["timestamp"])
    out = positions.positions_reset_to_time(recs, load(spark, data_dir, "topic_configs"), "billing", "orders",
                                            "2025-03-10T00:00:00Z")
    return write_and_read(out, new_work_dir(spark, "reset-commits"))


def positions_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positions table from commits before 2025-03-16, then merge the
    later commits into it (twice, to show the merge is idempotent)."""
    commits = _commits(spark, data_dir)
    cut = F.timestamp_micros(F.lit(log_ops.to_micros("2025-03-16T00:00:00Z")))
    table = new_work_dir(spark, "positions-table")
    t = SnapshotTable(spark, table)
    t.replace(positions.current_positions(commits.where(F.col("committed_at") < cut)))
    batch = commits.where(F.col("committed_at") >= cut)
    for _ in range(2):
        t.replace(positions.merge_positions(t.read(), batch))
    return t.read()


def group_lag_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag per consumer group and topic, with the most lagging partition."""
    return positions.group_lag_overview(consumer_lag_job(spark, data_dir))


def read_as_groups(records: DataFrame, commits: DataFrame, configs: DataFrame, state_dir: str, run: int) -> DataFrame:
    """Let every consumer group read on from where its earlier runs stopped.

    `records` are the positions (topic, partition, offset) that exist now.
    What each group reads goes to `deliveries`, and its new positions to
    `commits`, both under `state_dir` in a folder of the run. So a run that is
    done again replaces its own output. Returns start_offset, records and
    next_offset per group and partition.
    """
    saved = positions.current_positions(commit_log.with_runs_before(commits, f"{state_dir}/commits", run))
    assigned = positions.group_partitions(commits, configs).select(*positions.POSITION_KEY)
    start = write_and_read(assigned.join(saved.select(*positions.POSITION_KEY, "next_offset"), positions.POSITION_KEY, "left")
                           .withColumnRenamed("next_offset", "start_offset"), f"{state_dir}/starts/run={run}")
    unread = records.join(broadcast_if_small(start), ["topic", "partition"]).where("start_offset is null or offset >= start_offset")
    read = write_and_read(unread.select(*positions.POSITION_KEY, "offset"), f"{state_dir}/deliveries/run={run}")
    totals = read.groupBy(*positions.POSITION_KEY).agg(F.count("*").alias("records"), (F.max("offset") + 1).alias("_next"))
    report = write_and_read(start.join(totals, positions.POSITION_KEY, "left").select(
        F.lit(run).alias("run"), *positions.POSITION_KEY, "start_offset", F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("_next", "start_offset").alias("next_offset")), f"{state_dir}/reports/run={run}")
    commit_log.save_run(report.where("records > 0").select(*positions.POSITION_KEY, "next_offset"), f"{state_dir}/commits", run)
    return report
