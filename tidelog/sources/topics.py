"""Topics: live topics through Spark's Kafka connector, or their Parquet archives.

Operators take envelope DataFrames (key, value, topic, partition, offset,
timestamp, timestampType, headers), the shape Spark's Kafka source yields,
so the same code runs on a live subscription and on an archive. The live
connector needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from ..operators.joins import broadcast_if_small
from ..operators.running import offset_bucket, row_numbers
from ..schemas import ENVELOPE, ENVELOPE_COLUMNS
from ..session import new_work_dir
from .snapshots import list_dirs
from .tables import write_and_read


def kafka_read_options(bootstrap: str, topics: list[str], starting: str = "earliest") -> dict:
    """Options for reading topics from the earliest record with headers."""
    return {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics),
            "startingOffsets": starting, "includeHeaders": "true", "failOnDataLoss": "true"}


def subscribe_kafka(spark: SparkSession, bootstrap: str, topics: list[str], stream: bool = True) -> DataFrame:
    """Envelopes of live topics (streaming by default)."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**kafka_read_options(bootstrap, topics)).load()
    return df.select(*ENVELOPE_COLUMNS)


def publish_kafka(envelopes: DataFrame, bootstrap: str) -> None:
    """Write envelopes (topic, partition, key, value, headers) to live topics.
    The explicit partition column keeps the client-side partition choice."""
    envelopes.select("topic", "partition", "key", "value", "headers").write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap).save()


def publish_kafka_stream(envelopes: DataFrame, bootstrap: str, checkpoint: str):
    """Continuously write a streaming DataFrame of envelopes to live topics;
    the checkpoint keeps the progress, and the returned query runs until
    stopped."""
    return (envelopes.select("topic", "partition", "key", "value", "headers").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("checkpointLocation", checkpoint).start())


def subscribe_archive(archive: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the listed topics from an archive (a filter that reaches
    the Parquet scan)."""
    return archive.where(F.col("topic").isin(*topics))


def subscribe_archive_stream(spark: SparkSession, path: str, topics: list[str] | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """An archive folder read as a stream: new files become new records."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return df if topics is None else df.where(F.col("topic").isin(*topics))


def _has_table(spark: SparkSession, path: str) -> bool:
    return bool(list_dirs(spark, path))


def publish_to_archive(envelopes: DataFrame, path: str, timestamp_type: int | None = 0, keep: tuple[str, ...] = (),
                       ends: DataFrame | None = None) -> DataFrame:
    """Append envelopes to a topic archive as the broker would store them.

    Each (topic, partition) gets offsets continuing after the archive's
    largest offset (from 0 for a new partition) in the input's offset order;
    `ends` (topic, partition, next_offset) may name ends that the archive does
    not hold itself. Timestamps are kept and stamped with `timestamp_type`,
    or keep their own type if that is None. The write fails
    the job if any record is not written; the written count is verified.
    Returns the appended records read back, with the columns `keep` (such as
    the source position) stored beside them.
    """
    spark = envelopes.sparkSession
    src = envelopes.select(*ENVELOPE_COLUMNS, *keep)
    top = None
    if _has_table(spark, path):
        top = spark.read.schema(ENVELOPE).parquet(path).groupBy("topic", "partition") \
            .agg((F.max("offset") + 1).alias("next_offset"))
    if ends is not None:
        top = ends if top is None else top.unionByName(ends)
    numbered = row_numbers(src.withColumnRenamed("offset", "_src_offset"), ["topic", "partition"],
                           offset_bucket("_src_offset"), ["_src_offset"], "_n")
    if top is not None:
        top = write_and_read(top.groupBy("topic", "partition").agg(F.max("next_offset").alias("_base")), new_work_dir(spark, "ends"))
        numbered = numbered.join(broadcast_if_small(top), ["topic", "partition"], "left")
        base = F.coalesce(F.col("_base"), F.lit(0))
    else:
        base = F.lit(0)
    batch = "b" + os.urandom(8).hex()
    out = numbered.select(
        "key", "value", "topic", "partition", (base + F.col("_n") - 1).cast("long").alias("offset"),
        "timestamp", (F.col("timestampType") if timestamp_type is None else F.lit(timestamp_type)).cast("int").alias("timestampType"),
        "headers", *keep)
    sent = Observation()
    out.observe(sent, F.count(F.lit(1)).alias("records")).write.mode("append").parquet(f"{path}/batch={batch}")
    written = spark.read.schema(out.schema).parquet(f"{path}/batch={batch}")
    expected, got = sent.get["records"], written.count()
    if expected != got:
        raise RuntimeError(f"publish wrote {got} of {expected} records to {path}")
    return written
