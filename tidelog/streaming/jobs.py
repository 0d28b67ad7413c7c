"""Streaming jobs with exactly-once results across restarts.

Every job reads a source as micro-batches (`availableNow` runs that stop
when caught up), keeps its progress in a checkpoint folder and writes each
micro-batch through foreachBatch into a folder named by the batch id. A
retried batch overwrites its own folder, so the output is idempotent.
Archives can hold a record several times; a streaming dropDuplicates on
(topic, partition, offset) drops copies however far apart they arrive. Its
state (one small row per record id, sharded by key across tasks) lives in
the RocksDB state store and in the checkpoint, so restarts keep it.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import log_ops, orders, users
from ..schemas import ENVELOPE_COLUMNS, RECORD_ID, USER_FIELDS
from ..session import apply_defaults
from ..sources.snapshots import list_dirs
from ..sources.topics import subscribe_archive_stream

BATCH_COL = "batch_id"


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches written so far to a batch-folder table, or None."""
    if not any(n.startswith(f"{BATCH_COL}=") for n in list_dirs(spark, path)):
        return None
    return spark.read.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """(Re)write one micro-batch's folder; replays overwrite the same rows.

    With `partition_by`, the folders below it are named by these columns,
    which also stay in the files: a name like "0042" read from a folder would
    become a number. The rows of a folder are brought together first, as
    otherwise every task writes a small file into every folder.
    """
    target = f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"
    if not partition_by:
        df.write.mode("overwrite").parquet(target)
        return
    folders = [f"by_{c}" for c in partition_by]
    with _adaptive(df.sparkSession):
        df.withColumns({f: F.col(c) for f, c in zip(folders, partition_by)}).hint("rebalance", *folders) \
            .write.mode("overwrite").partitionBy(*folders).parquet(target)


@contextmanager
def _adaptive(spark: SparkSession):
    """Let Spark size the tasks of a micro-batch's own writes by their data, so
    that a large folder is split; streams have this switched off for their state."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (the default store keeps it on the heap)."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def unique_records(stream: DataFrame) -> DataFrame:
    """Each record of a stream once, exactly, across batches and restarts."""
    _use_rocksdb(stream.sparkSession)
    return stream.dropDuplicates(RECORD_ID)


def run(query_writer, checkpoint: str, name: str, processing_time: str | None = None):
    """Start a stream on its checkpoint.

    Without `processing_time` it runs until caught up with its source and
    stops (availableNow); with one (e.g. "2 seconds") it keeps running on
    that trigger and the started query is returned.
    """
    w = query_writer.option("checkpointLocation", checkpoint).queryName(name)
    if processing_time:
        return w.trigger(processingTime=processing_time).start()
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return None


# ------------------------------------------------------------------ jobs

def decode_orders_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                         max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Decode order envelopes as they arrive: decoded and rejected rows go to
    `out/decoded`, rejected ones also to the side output `out/rejected`."""
    apply_defaults(spark)
    stream = unique_records(subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    decoded_path, rejected_path = os.path.join(out, "decoded"), os.path.join(out, "rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        dec = orders.order_json_decode(batch.where(F.col("value").isNotNull())).persist()
        write_batch(dec, decoded_path, batch_id)
        write_batch(dec.where("rejected"), rejected_path, batch_id)
        dec.unpersist()

    query = stream.writeStream.foreachBatch(handle)
    return run(query, checkpoint, "orders_stream_decode", processing_time)


def stock_levels_stream(spark: SparkSession, source: str, stock: DataFrame, checkpoint: str, out: str,
                        max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Keep stock levels per product as order messages arrive.

    Records are deduplicated, decoded and their item quantities summed per
    product by a streaming aggregation (state kept across restarts); in
    update mode each micro-batch writes the levels of the products it
    changed to its own folder under `out`.
    """
    apply_defaults(spark)
    recs = unique_records(subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    ordered = orders.ordered_units(orders.decoded_orders(recs))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("product_id", "ordered")
        levels = orders.stock_levels(changed, stock).join(changed.select("product_id"), "product_id", "left_semi")
        write_batch(levels, out, batch_id)

    query = ordered.writeStream.outputMode("update").foreachBatch(handle)
    return run(query, checkpoint, "stock_levels_stream", processing_time)


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Rows of the newest batch that updated each key."""
    df = read_batches(spark, out)
    if df is None:
        raise FileNotFoundError(f"no output in {out}")
    cols = [c for c in df.columns if c not in keys and c != BATCH_COL]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("r")).select(*keys, "r.*")


def stock_levels_state(spark: SparkSession, out: str, stock: DataFrame) -> DataFrame:
    """Current stock levels: products updated by the stream with their
    latest level, plus stocked products never ordered."""
    updated = latest_per_key(spark, out, ["product_id"])
    never = orders.stock_levels(spark.createDataFrame([], "product_id string, ordered bigint"), stock) \
        .join(updated.select("product_id"), "product_id", "left_anti")
    return updated.select("product_id", "opening", "ordered", "remaining").unionByName(never)


def compact_stream(spark: SparkSession, source: str, checkpoint: str, state: str,
                   max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Maintain the last record per (topic, partition, key) as records arrive.

    A streaming max_by aggregation keeps, per key, the record with the
    highest offset seen so far (deletes included, so a later batch carrying
    a lower offset can never bring a deleted key back). In update mode each
    micro-batch writes only the keys it changed to its own folder, so the
    work per batch follows the batch, not the table.
    """
    apply_defaults(spark)
    stream = subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    _use_rocksdb(spark)
    latest = (stream.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct(*ENVELOPE_COLUMNS), F.col("offset")).alias("r")).select("r.*"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ENVELOPE_COLUMNS), state, batch_id)

    query = latest.writeStream.outputMode("update").foreachBatch(handle)
    return run(query, checkpoint, "compact_latest_stream", processing_time)


def compacted_view(spark: SparkSession, state: str) -> DataFrame:
    """The current-state table from the changed keys written per batch: the
    newest row of each key, without deletes."""
    updates = read_batches(spark, state)
    if updates is None:
        raise FileNotFoundError(f"no compaction state in {state}")
    latest = updates.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct(*ENVELOPE_COLUMNS), F.col("offset")).alias("r")).select("r.*")
    return latest.where(F.col("value").isNotNull()).select(*ENVELOPE_COLUMNS)


def consume_users_stream(spark: SparkSession, source: str, registry: DataFrame, checkpoint: str,
                         out: str, max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Decode registry-framed user messages as they arrive, each record once
    across restarts (reject mode: failures keep their reason)."""
    apply_defaults(spark)
    stream = unique_records(subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        dec = users.registry_decode(batch.where(F.col("value").isNotNull()), registry, "reject")
        write_batch(dec.select(*RECORD_ID, *USER_FIELDS, "reason"), out, batch_id)

    query = stream.writeStream.foreachBatch(handle)
    return run(query, checkpoint, "user_consume_stream", processing_time)


def archive_sink_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                        max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Copy topic records into a table partitioned by topic and UTC day,
    each record exactly once across restarts."""
    apply_defaults(spark)
    stream = unique_records(subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ENVELOPE_COLUMNS).withColumn("day", log_ops.utc_day()), out, batch_id,
                    ["topic", "day"])

    query = stream.writeStream.foreachBatch(handle)
    return run(query, checkpoint, "topic_archive_sink", processing_time)


def throughput_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                      max_files_per_trigger: int = 1, processing_time: str | None = None):
    """Records and bytes per topic per minute of record time. There is no
    watermark: a late record updates the minute it belongs to, however late
    it arrives; each micro-batch writes the minutes it changed. Copies are
    dropped after a message is reduced to its size, so no message is shuffled."""
    apply_defaults(spark)
    stream = subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    recs = unique_records(stream.select(*RECORD_ID, "timestamp", log_ops.record_size().alias("size")))
    counts = log_ops.topic_throughput_per_minute(recs, F.col("size"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    query = counts.writeStream.outputMode("update").foreachBatch(handle)
    return run(query, checkpoint, "topic_throughput", processing_time)


def throughput_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["topic", "minute"]).select("topic", "minute", "records", "bytes")


def read_output(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    df = read_batches(spark, out)
    if df is None:
        raise FileNotFoundError(f"no output in {out}")
    return df.select(*columns)



def report_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                  max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Write one report line per arriving message (its topic[partition]@offset
    label and its headers as text) to a table, each record once."""
    from ..operators.envelopes import message_report
    apply_defaults(spark)
    stream = unique_records(subscribe_archive_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    reports = message_report(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    query = reports.writeStream.foreachBatch(handle)
    return run(query, checkpoint, "message_report_stream", processing_time)
