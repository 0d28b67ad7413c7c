"""The saved read positions of consumer groups: an append-only table of commits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from .snapshots import list_dirs

COMMITS = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def with_saved(commits: DataFrame, path: str | None) -> DataFrame:
    """A commit log together with the commits that earlier runs saved under `path`."""
    spark, columns = commits.sparkSession, ["group_id", "topic", "partition", "next_offset", "committed_at"]
    if path is None or not list_dirs(spark, path):
        return commits.select(*columns)
    return commits.select(*columns).unionByName(spark.read.schema(COMMITS).parquet(path).select(*columns))


def save(positions: DataFrame, path: str) -> None:
    """Append a group's positions, committed now; earlier commits are never touched."""
    positions.withColumn("committed_at", F.current_timestamp()) \
        .withColumn("run", F.lit("r" + uuid.uuid4().hex[:12])).write.mode("append").partitionBy("run").parquet(path)


def save_run(positions: DataFrame, path: str, run: int) -> None:
    """Write the positions that one numbered run commits. Doing the run again replaces them."""
    positions.withColumn("committed_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}/run={run:06d}")


def with_runs_before(commits: DataFrame, path: str, run: int) -> DataFrame:
    """A commit log together with what save_run wrote in runs before `run`."""
    spark, columns = commits.sparkSession, [c.split()[0] for c in COMMITS.split(", ")]
    earlier = [f"{path}/{d}" for d in list_dirs(spark, path) if d.startswith("run=") and int(d[4:]) < run]
    if not earlier:
        return commits.select(*columns)
    return commits.select(*columns).unionByName(spark.read.schema(COMMITS).parquet(*earlier))
