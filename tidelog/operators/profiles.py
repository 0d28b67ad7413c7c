"""User profiles over time: as they were at a moment, and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..schemas import RECORD_ID, USER_FIELDS
from .running import offset_bucket, running, running_by_range
from .users import registry_decode

LOG_KEY = ["topic", "partition", "key"]


def usable_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Keyed records that decode, and deletes (`deleted`), with the user fields."""
    keyed = records.where(F.col("key").isNotNull()).select("key", *RECORD_ID, "timestamp", "value")
    decoded = registry_decode(keyed, registry).where(F.col("reason").isNull()).withColumn("deleted", F.lit(False))
    deletes = keyed.where(F.col("value").isNull()).withColumn("deleted", F.lit(True))
    cols = ["key", *RECORD_ID, "timestamp", "deleted"]
    return decoded.select(*cols, *USER_FIELDS).unionByName(deletes.select(*cols), allowMissingColumns=True)


def with_profiles_then(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add to each order its user's profile as it was when the order was placed.

    That is the latest record of `profiles` (usable_records of one topic) with
    the order's user id as key, not newer than the order; its position is
    profile_partition and profile_offset. All are null without such a record
    and when it is a delete. `orders` and `profiles` are written tables.
    Both lie on one line of time per user, along which the last profile is
    carried forward, so a user with very many orders is split by time.
    """
    state = F.struct("timestamp", "partition", "offset", "deleted", *USER_FIELDS)
    changes = profiles.select("key", "timestamp", F.lit(0).alias("kind"), state.alias("profile"))
    placed = orders.select(F.encode("user_id", "UTF-8").alias("key"), "timestamp", F.lit(1).alias("kind"), F.struct(*orders.columns).alias("order"))
    line = running_by_range(changes.unionByName(placed, allowMissingColumns=True), ["key"], ["timestamp", "kind"], F.col("profile"), "max", "then")
    known = F.coalesce(~F.col("then.deleted"), F.lit(False))
    return line.where("kind = 1").select(
        "order.*", *[F.when(known, F.col(f"then.{c}")).alias(c) for c in USER_FIELDS],
        *[F.when(known, F.col(f"then.{c}")).alias(f"profile_{c}") for c in ("partition", "offset")])


def profile_history(records: DataFrame) -> DataFrame:
    """One row per state of a profile, with the records where it began and ended.

    `records` are usable_records. Those of a key count in offset order. A
    state ends with the record that begins another or deletes the user, and
    lasts while there is none. The record before, and the next that ends a
    state, are carried across ranges of offsets, so a key with very many
    records is split.
    """
    state = F.struct(F.col("offset").alias("at"), "deleted", *USER_FIELDS)
    before = running(records, LOG_KEY, offset_bucket(), ["offset"], state, "max", "_before", inclusive=False)
    same = F.struct("deleted", *USER_FIELDS).eqNullSafe(F.struct("_before.deleted", *[f"_before.{c}" for c in USER_FIELDS]))
    turns = before.where(~same).drop("_before")
    ended = running(turns, LOG_KEY, offset_bucket(), ["offset"], F.struct("offset", "timestamp"), "min", "_until", descending=True, inclusive=False)
    return ended.where(~F.col("deleted")).select(
        *LOG_KEY, F.col("offset").alias("from_offset"), F.col("timestamp").alias("from_time"),
        F.col("_until.offset").alias("until_offset"), F.col("_until.timestamp").alias("until_time"), *USER_FIELDS)


def erased_keys(users: DataFrame) -> DataFrame:
    """Keys of users whose last record is a delete in every partition that has records of theirs."""
    last = users.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(
        F.max_by(F.col("value").isNotNull(), F.col("offset")).alias("kept"))
    return last.groupBy("key").agg(F.max("kept").alias("kept")).where(~F.col("kept")).select("key")
