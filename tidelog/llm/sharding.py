"""Sharding of a corpus into contiguous ranges of nearly equal size.

Texts are ordered by hash. The hash range is cut into atomic groups, so all
copies of a text are in one group, and the sizes of the groups are known in
order. A binary search finds the smallest shard capacity for which a greedy
pass over the groups needs no more than the wanted number of shards, and the
order is cut within that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidelog.llm import common

SHARDS = 24
# Atomic groups. Their sizes are the only rows that reach the driver.
GROUPS = 1 << 16
# Runs of rows per shard that are numbered separately.
RUNS = 1024


def shards_needed(ends: list[int], capacity: int) -> int:
    """Shards that a greedy pass fills when each takes as many groups as it may.

    `ends` holds the running total after each group; none exceeds `capacity` alone.
    """
    used, at = 0, 0
    while at < len(ends):
        at = bisect_right(ends, (ends[at - 1] if at else 0) + capacity)
        used += 1
    return used


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each of `shards` contiguous shards, the largest as small as possible.

    Within the smallest feasible capacity, each cut is the one nearest to an
    even share of what is left, so the last shard isn't a small rest.
    """
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0
    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if shards_needed(ends, middle) <= shards else (middle + 1, high)
    before = [0, *ends]
    earliest = [len(sizes)]  # where the last, second last, ... shard can begin at the earliest
    for _ in range(shards - 1):
        earliest.append(bisect_left(before, before[earliest[-1]] - low))
    cuts = [0]
    for k in range(1, shards):
        done = before[cuts[-1]]
        even = done + (total - done) / (shards - k + 1)
        near = bisect_left(before, even)
        if near and near < len(before) and before[near] - even > even - before[near - 1]:
            near -= 1
        latest = bisect_right(before, done + low) - 1
        cuts.append(min(max(near, earliest[shards - k], cuts[-1]), latest))
    return cuts


def shard(docs: DataFrame, shards: int = SHARDS, groups: int = GROUPS) -> DataFrame:
    """Give every document (doc_id, text) a shard and a gapless slot in it.

    A document's size is its UTF-8 bytes plus 8; a null text counts as empty.
    Equal texts share a shard, so a text whose copies hold more than a shard's
    fair part makes its shard that much larger. Returns doc_id, size,
    text_crc32, shard and slot. Slots are counted in runs of rows dealt by
    doc_id, so a hot text is never numbered by one task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = common.materialise(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run")), "shard-rows")
    sizes = [(r["group"], r["bytes"]) for r in
             rows.groupBy("group").agg(F.sum("size").alias("bytes")).orderBy("group").collect()]
    at = F.lit(0)
    for i in minimax_cuts([s for _, s in sizes], shards)[1:]:
        at = at + (F.col("group") >= (sizes[i][0] if i < len(sizes) else groups)).cast("int")
    placed = rows.withColumn("shard", at)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "run").count().withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id"))
    return placed.withColumn("within", within).join(runs, ["shard", "run"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("within") - 1).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies of a text together."""
    return shard(common.documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
