"""Jobs that serve orders: reserving stock, notifying users, retrying dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.hashing import crc32_partition
from ..functions.order_json import decode_order_values, encode_order_json, order_struct
from ..operators import allocation, envelopes, orders, profiles
from ..schemas import ENVELOPE_COLUMNS, ORDER_FIELDS, RECORD_ID, USER_FIELDS
from ..session import apply_defaults, new_work_dir
from ..sources import topics
from ..sources.tables import load, load_records, write_and_read, write_table
from .order_jobs import dead_letter_envelopes

NOTIFICATIONS, NOTIFICATION_PARTITIONS = "order-notifications", 6


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_defaults(spark)
    return orders.decoded_orders(load_records(spark, data_dir, "order_log", columns=["timestamp", "value"]))


def notifications(rows: DataFrame, value: Column) -> DataFrame:
    """Messages about orders, keyed by order id, with the source record's position and time."""
    key = F.encode("order_id", "UTF-8")
    return rows.select(
        key.alias("key"), F.encode(F.to_json(value), "UTF-8").alias("value"), F.lit(NOTIFICATIONS).alias("topic"),
        crc32_partition(key, F.lit(NOTIFICATION_PARTITIONS)).alias("partition"), "offset", "timestamp", F.lit(0).alias("timestampType"),
        envelopes.headers_literal([("source", "order-service")]).alias("headers"),
        *[F.col(c).alias(f"source_{c}") for c in RECORD_ID])


SOURCE = tuple(f"source_{c}" for c in RECORD_ID)


def order_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve stock for orders as they arrived; write the units per item, the stock left and a 'completed' event per completed order."""
    work, stock = new_work_dir(spark, "allocation"), load(spark, data_dir, "stock")
    placed = write_and_read(allocation.first_arrivals(_decoded(spark, data_dir)), f"{work}/orders")
    reserved = write_and_read(allocation.reserve_stock(placed, stock), f"{work}/reserved-items")
    write_table(allocation.stock_left(stock, reserved), f"{work}/stock")
    status = write_and_read(allocation.allocation_status(placed, reserved), f"{work}/status")
    done = status.where(F.col("status") == "completed")
    topics.publish_to_archive(notifications(done, F.struct(F.lit("completed").alias("event"), "order_id", "user_id", "reserved")),
                              f"{work}/{NOTIFICATIONS}", keep=SOURCE)
    return status.select("order_id", "user_id", "ordered", "reserved", "status")


def order_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a notification per order, addressed with the user's profile as it was when the order was placed."""
    work = new_work_dir(spark, "notifications")
    placed = write_and_read(_decoded(spark, data_dir).select(*RECORD_ID, "timestamp", "order_id", "user_id"), f"{work}/orders")
    users = load_records(spark, data_dir, "user_log", columns=["key", "timestamp", "value"]).where(F.col("topic") == "users")
    known = write_and_read(profiles.usable_records(users, load(spark, data_dir, "schema_registry")), f"{work}/profiles")
    addressed = write_and_read(profiles.with_profiles_then(placed, known), f"{work}/addressed")
    topics.publish_to_archive(notifications(addressed, F.struct("order_id", "user_id", *USER_FIELDS)), f"{work}/{NOTIFICATIONS}", keep=SOURCE)
    return addressed.select(*RECORD_ID, "order_id", "user_id", *USER_FIELDS, "profile_partition", "profile_offset")


def retry_dead_letters(letters: DataFrame) -> DataFrame:
    """Decode dead letters again, numbers in strings allowed; adds the order fields, `repaired`, and the source's own headers."""
    dec = decode_order_values(letters, text_numbers=True).withColumn("repaired", F.col("reason").isNull())
    added = F.size("headers") - envelopes.DEAD_LETTER_HEADERS
    return dec.withColumn("headers", F.slice("headers", F.lit(1), added))


def dead_letter_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish repaired dead letters behind the last records of their source partitions, and keep the others as given up."""
    apply_defaults(spark)
    work = new_work_dir(spark, "dead-letter-retry")
    dead_letter_envelopes(spark, data_dir, f"{work}/orders-dlq")
    letters = topics.subscribe_archive(spark.read.parquet(f"{work}/orders-dlq"), ["orders-dlq"])
    tried = write_and_read(retry_dead_letters(letters.select(*ENVELOPE_COLUMNS, *SOURCE)), f"{work}/tried")
    write_table(tried.where("not repaired").select(*ENVELOPE_COLUMNS, *SOURCE, "reason"), f"{work}/given-up")

    repaired = tried.where("repaired").select(
        "key", encode_order_json(order_struct()).alias("value"), *[F.col(f"source_{c}").alias(c) for c in RECORD_ID],
        "timestamp", "timestampType", "headers", *SOURCE)
    ends = load(spark, data_dir, "order_log").groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    sent = topics.publish_to_archive(repaired, f"{work}/orders", timestamp_type=None, keep=SOURCE, ends=ends)
    again = sent.select(*SOURCE, "offset")
    order = [F.when(F.col("repaired"), F.col(c)).alias(c) for c in ORDER_FIELDS]
    return tried.select(*SOURCE, "repaired", *order).join(again, list(SOURCE), "left").select(*SOURCE, "repaired", "offset", *ORDER_FIELDS)
