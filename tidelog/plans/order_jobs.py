"""Jobs over order messages, the order tables and the JSON-lines file log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.hashing import crc32_partition
from ..functions.order_json import decode_order_values, encode_order_json, order_struct
from ..operators import envelopes, orders, positions
from ..operators.partitioning import keyed_or_round_robin
from ..operators.running import row_numbers_by_range
from ..schemas import ORDER_FIELDS, RECORD_ID
from ..session import apply_defaults, new_work_dir
from ..sources import commits, jsonl, topics
from ..sources.tables import load, load_records, write_and_read, write_table


def _records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    apply_defaults(spark)
    return load_records(spark, data_dir, "order_log", columns=columns)


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable order records with their timestamp (values and time only are read)."""
    return orders.decoded_orders(_records(spark, data_dir, ["timestamp", "value"]))


def assembled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return orders.order_assemble(load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem"))


def order_assemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembled_orders(spark, data_dir)


def order_json_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every order message; rejected records also go to a quarantine
    table. Returns one row per record with a value."""
    dec = orders.order_json_decode(_records(spark, data_dir, ["value"]))
    out = new_work_dir(spark, "order-decode")
    dec = write_and_read(dec, f"{out}/decoded")
    write_table(orders.order_rejects(_records(spark, data_dir, ["value"])), f"{out}/quarantine")
    return dec


def order_json_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_json_encode(_decoded(spark, data_dir))


def order_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_total(_decoded(spark, data_dir))


def order_total_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_total_mismatch(_decoded(spark, data_dir))


def order_dedupe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_dedupe(_decoded(spark, data_dir))


def bad_order_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable order messages (raw bytes and reason) to a table."""
    rej = orders.order_rejects(_records(spark, data_dir, ["value"]))
    return write_and_read(rej, new_work_dir(spark, "order-quarantine"))


def dead_letter_envelopes(spark: SparkSession, data_dir: str, archive: str) -> DataFrame:
    """Publish undecodable (non-tombstone) order messages to topic 'orders-dlq'
    in `archive`, with the error and source position in headers."""
    rejects = decode_order_values(_records(spark, data_dir).where(F.col("value").isNotNull())).where(F.col("reason").isNotNull())
    return topics.publish_to_archive(envelopes.dead_letters(rejects), archive, keep=("source_topic", "source_partition", "source_offset"))


def dead_letter_envelopes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    written = dead_letter_envelopes(spark, data_dir, new_work_dir(spark, "dlq"))
    return written.select("source_topic", "source_partition", "source_offset", "key", "value", "headers")


def order_items_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per item of every decoded order as a table."""
    items = orders.order_items(_decoded(spark, data_dir))
    return write_and_read(items, new_work_dir(spark, "order-items"))


def product_units_sold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.product_units_sold(_decoded(spark, data_dir))


def user_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.user_order_summary(_decoded(spark, data_dir))


def stock_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening stock minus units of every decoded order record (copies included)."""
    dec = _decoded(spark, data_dir)
    return orders.stock_levels(orders.ordered_units(dec), load(spark, data_dir, "stock"))


def stock_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.stock_shortfall(stock_levels_job(spark, data_dir))


def order_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both event streams of every decoded order to one sink."""
    ev = orders.order_fanout(_decoded(spark, data_dir))
    return write_and_read(ev, new_work_dir(spark, "order-events"), ["topic"]) \
        .select("source_topic", "source_partition", "source_offset", "topic", "event", "key")


def order_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each order once (lowest position per order id): emit its
    inventory and notification events and return stock levels per product."""
    work = new_work_dir(spark, "order-processing")
    once = write_and_read(orders.counted_orders(_decoded(spark, data_dir).where(F.col("order_id") != "")), f"{work}/orders")
    events = orders.order_fanout(once).join(once.select(*[F.col(c).alias(f"source_{c}") for c in RECORD_ID], "order_id", "items", "timestamp"),
                                            [f"source_{c}" for c in RECORD_ID])
    items = F.when(F.col("event") == "items_ordered", F.col("items"))
    topics.publish_to_archive(events.select(
        "key", F.encode(F.to_json(F.struct("event", "order_id", items.alias("items"))), "UTF-8").alias("value"), "topic",
        crc32_partition(F.col("key"), F.lit(6)).alias("partition"), F.col("source_offset").alias("offset"), "timestamp",
        F.lit(0).alias("timestampType"), envelopes.headers_literal([("source", "order-service")]).alias("headers"),
        *[f"source_{c}" for c in RECORD_ID]), f"{work}/events", keep=tuple(f"source_{c}" for c in RECORD_ID))
    levels = orders.stock_levels(orders.ordered_units(once), load(spark, data_dir, "stock"))
    return write_and_read(levels, f"{work}/stock")


def order_file_produce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the assembled orders as JSON lines to a file log and return
    the log read back."""
    log = new_work_dir(spark, "order-file-log")
    jsonl.append_jsonl(assembled_orders(spark, data_dir), log)
    return jsonl.read_jsonl(spark, log)


def jsonl_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded orders of partition 0, then all other decoded orders,
    to a new JSON-lines folder; return the final folder read back."""
    dec = _decoded(spark, data_dir)
    log = new_work_dir(spark, "jsonl-append")
    jsonl.append_jsonl(dec.where(F.col("partition") == 0).select(*ORDER_FIELDS), log)
    jsonl.append_jsonl(dec.where(F.col("partition") != 0).select(*ORDER_FIELDS), log)
    return jsonl.read_jsonl(spark, log)


def order_topic_produce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish assembled orders to topic 'orders' of a new archive: key =
    order_id, partition = crc32(key) mod the topic's partitions, offsets
    from 0 per partition in o_orderkey order, header source='order-service'."""
    apply_defaults(spark)
    parts = load(spark, data_dir, "topic_configs").select("topic", "partitions")
    base = assembled_orders(spark, data_dir).withColumn("topic", F.lit("orders")).join(parts, "topic")
    key = F.encode("order_id", "UTF-8")
    env = base.select(
        key.alias("key"), encode_order_json(order_struct()).alias("value"), F.lit("orders").alias("topic"),
        crc32_partition(key, F.col("partitions")).alias("partition"),
        F.col("order_id").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        envelopes.headers_literal([("source", "order-service")]).alias("headers"))
    written = topics.publish_to_archive(env, new_work_dir(spark, "orders-topic"))
    dec = F.from_json(F.col("value").cast("string"), "struct<order_id:string,user_id:string,"
                      "items:array<struct<product_id:string,quantity:bigint,price:double>>,total_price:double>")
    return written.select("key", "topic", "partition", "offset", dec.alias("o")).select(
        "key", "topic", "partition", "offset", *[F.col(f"o.{f}").alias(f) for f in ORDER_FIELDS])


def order_topic_consume_job(spark: SparkSession, data_dir: str, group_id: str = "billing",
                            commits_path: str | None = None) -> DataFrame:
    """Read the order topics from the group's positions (earliest when none),
    decode, report each message, keep undecodable ones as errors, and commit
    the next positions.

    Positions are read from consumer_commits and from `commits_path`, and
    appended there, so the next run goes on where this one stopped.
    """
    names, work = ["orders", "orders-backfill"], new_work_dir(spark, "order-consume")
    commits_path = commits_path or f"{work}/commits"
    recs = _records(spark, data_dir, ["value"]).where(F.col("topic").isin(*names))
    saved = commits.with_saved(load(spark, data_dir, "consumer_commits"), commits_path).where(
        (F.col("group_id") == group_id) & F.col("topic").isin(*names))
    pos = write_and_read(positions.current_positions(saved), f"{work}/positions")
    dec = decode_order_values(positions.unread_by_group(recs, pos))
    ok = F.col("reason").isNull()
    out = dec.select(*RECORD_ID, envelopes.report_label().alias("report"),
                     *[F.when(ok, F.col(f)).alias(f) for f in ORDER_FIELDS],
                     F.when(~ok, F.lit("undecodable")).alias("error"))
    out = write_and_read(out, f"{work}/consumed")
    parts = out.select("topic", "partition").distinct()
    commits.save(positions.advance_positions(out, pos, parts, group_id), commits_path)
    return out


def jsonl_to_topic_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move decodable lines of the file log onto topic 'orders-from-files':
    key = order_id, partition = crc32(key) mod 6 (line sequence mod 6 when
    keyless), offsets from 0 per partition in (file_name, line_no) order.

    Lines are decoded once; only their names and keys are numbered.
    """
    apply_defaults(spark)
    work, place = new_work_dir(spark, "bridge"), ["file_name", "line_no"]
    decoded = jsonl.decode_lines(load(spark, data_dir, "order_lines")).where(F.col("error").isNull())
    lines = write_and_read(decoded.select(*place, envelopes.text_key("order_id").alias("key"), "written_at",
                                          F.encode(jsonl.clean_line(F.col("line")), "UTF-8").alias("value")), f"{work}/lines")
    numbered = row_numbers_by_range(lines.select(*place, "key"), [], place, "_seq")
    routed = write_and_read(numbered.select(*place, keyed_or_round_robin(F.col("key"), F.col("_seq") - 1, 6).alias("partition")), f"{work}/routes")
    offsets = row_numbers_by_range(routed, ["partition"], place, "_n")
    written = write_and_read(lines.join(offsets, place).select(
        "key", "value", F.lit("orders-from-files").alias("topic"), "partition", (F.col("_n") - 1).alias("offset"),
        F.col("written_at").alias("timestamp"), F.lit(0).alias("timestampType"), envelopes.headers_literal([("source", "file-log")]).alias("headers"),
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line")), f"{work}/orders-from-files")
    return written.select("source_file", "source_line", "key", "value", "topic", "partition", "offset")


def revenue_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, units and revenue from the order messages."""
    return orders.revenue_by_day(_decoded(spark, data_dir))
