"""Approximate statistics with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def distinct_keys_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record count and HyperLogLog++ estimate of distinct non-null keys
    per partition (relative standard deviation `rsd`)."""
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("key", rsd).cast("long").alias("distinct_keys"))


def message_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p95/p99 of value size per topic from a quantile sketch (rank error
    about 1/accuracy), with exact count and maximum. Exact copies of a record
    in a raw archive count once."""
    sizes = records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.octet_length("value").cast("long").alias("size")).distinct()
    agg = sizes.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.max("size").alias("max_size"),
                                     F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"), "max_size")


def hot_keys_approx(records: DataFrame, min_share: float = 0.01, max_items: int = 8192) -> DataFrame:
    """Keys holding at least `min_share` of a topic's records, from a
    frequent-items sketch of bounded size (`max_items` tracked per task).

    The sketch's count error is a small fraction of the topic total
    (roughly 3.5 / max_items); keys are returned when their estimate reaches
    three quarters of the threshold, so every key at or above the share is
    kept and keys at half of it are not.
    """
    k = int(2 / min_share)
    agg = records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("_all"),
        F.call_function("approx_top_k", F.when(F.col("key").isNotNull(), F.hex("key")), F.lit(k),
                        F.lit(max_items)).alias("_top"))
    ex = agg.select("topic", "_all", F.explode("_top").alias("t"))
    return ex.where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("_all") * (0.75 * min_share))) \
        .select("topic", F.unhex("t.item").alias("key"), F.col("t.count").cast("long").alias("records"))
