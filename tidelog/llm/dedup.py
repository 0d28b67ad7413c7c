"""Exact deduplication of arriving documents against an immutable snapshot.

Texts are compared after every run of ASCII white space is replaced by one
space. A snapshot keeps one row per distinct text (its digest) and, for each
bucket of digests, a static binary-fuse filter: three hashes pick three cells
whose exclusive-or is the digest's fingerprint, about nine bits for each
digest. Arriving digests that a bucket's filter refuses are new for certain;
only the others join the snapshot. Repeats among the arrivals are grouped
apart from that. Texts of every group that is left are compared byte by byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelog.llm import common
from tidelog.operators.joins import broadcast_if_small

# Distinct texts whose digests share one filter.
DIGESTS_PER_FILTER = 1024


# --- the filter ---------------------------------------------------------------

def _cells(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Each key's three cells, in three neighbouring segments."""
    with np.errstate(over="ignore"):
        h = _mixed(keys, seed)
        first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        inside = [(h >> np.uint64(s)).astype(np.int64) % segment for s in (0, 17, 34)]
    return np.stack([(first + i) * segment + x for i, x in enumerate(inside)], axis=1)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(32))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 0) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A binary-fuse filter over distinct unsigned 64-bit keys.

    Cells that only one remaining key uses are peeled off until no key is
    left; fingerprints are then written in reverse order. A seed for which
    keys remain is replaced by the next.
    """
    n = len(keys)
    segment = 1 << max(2, round(math.log(max(n, 2)) / math.log(3.33) + 1.25))
    segments = max(1, math.ceil(1.25 * n / segment))
    for seed in range(1, 1000):
        cells = _cells(keys, seed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(cells.ravel(), minlength=size)
        held = np.zeros(size, dtype=np.int64)  # exclusive-or of the keys at each cell
        np.bitwise_xor.at(held, cells.ravel(), np.repeat(np.arange(n), 3))
        alone, order = list(np.flatnonzero(count == 1)), []
        while alone:
            cell = alone.pop()
            if count[cell] != 1:
                continue
            key = held[cell]
            order.append((key, cell))
            for c in cells[key]:
                count[c] -= 1
                held[c] ^= key
                if count[c] == 1:
                    alone.append(c)
        if len(order) == n:
            table, prints = np.zeros(size, dtype=np.uint8), _fingerprint(keys)
            for key, cell in reversed(order):
                a, b, c = cells[key]
                table[cell] ^= prints[key] ^ table[a] ^ table[b] ^ table[c]
            return np.array([seed, segment, segments], dtype="<u4").tobytes() + table.tobytes()
    raise ValueError("keys of a filter must be distinct")


def may_contain(fuse: bytes, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not built from."""
    seed, segment, segments = (int(x) for x in np.frombuffer(fuse, dtype="<u4", count=3))
    table = np.frombuffer(fuse, dtype=np.uint8, offset=12)
    return np.bitwise_xor.reduce(table[_cells(keys, seed, segment, segments)], axis=1) == _fingerprint(keys)


# --- snapshots and batches ------------------------------------------------------

@dataclass
class Snapshot:
    """An immutable set of texts.

    texts: one row per distinct text (sha256, keep_id, copies);
    filters: one row per bucket of digests (bucket, fuse); buckets: their number.
    """

    texts: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \x09-\x0D]+", " ")


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _key() -> Column:
    """64 bits of the digest as a long, and so the filters' key."""
    half = lambda at: F.conv(F.substring("sha256", at, 8), 16, 10).cast("long")
    return F.shiftleft(half(1), 32).bitwiseOR(half(9))


def take_snapshot(rows: DataFrame, digests_per_filter: int = DIGESTS_PER_FILTER) -> Snapshot:
    """Freeze fingerprinted rows (doc_id, sha256) as a snapshot with its filters."""
    common.python_tasks(rows.sparkSession)
    texts = common.materialise(_distinct(rows), "snapshot-texts")
    buckets = common.groups_for(texts.count(), digests_per_filter)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(group["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "fuse": [build_filter(keys)]})

    keyed = texts.select(_key().alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)).cast("long"))
    filters = keyed.groupBy("bucket").applyInPandas(build, "bucket long, fuse binary")
    return Snapshot(texts, common.materialise(filters, "snapshot-filters"), buckets)


def _screened(arrived: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Arriving distinct texts that the snapshot's filters don't refuse."""
    def screen(group: pd.DataFrame, fuse: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(fuse):
            return group.iloc[:0].drop(columns=["key", "bucket"])
        hit = may_contain(fuse["fuse"].iloc[0], group["key"].to_numpy().view(np.uint64))
        return group[hit].drop(columns=["key", "bucket"])

    keyed = arrived.withColumn("key", _key()).withColumn("bucket", F.pmod("key", F.lit(snapshot.buckets)).cast("long"))
    return keyed.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")) \
        .applyInPandas(screen, "sha256 string, keep_id long, copies long")


def repeated_texts(arrivals: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Every text with more than one row in the snapshot and the arrivals together.

    Returns sha256, keep_id (the smallest doc_id) and copies.
    """
    new, old = common.materialise(_distinct(arrivals), "arrived-texts"), snapshot.texts
    known = _screened(new, snapshot).alias("n").join(old.alias("o"), "sha256").select(
        "sha256", F.least("n.keep_id", "o.keep_id").alias("keep_id"),
        (F.col("n.copies") + F.col("o.copies")).alias("copies"))
    known = common.materialise(known, "known-texts")
    return known.unionByName(new.filter("copies > 1").join(known, "sha256", "left_anti")) \
        .unionByName(old.filter("copies > 1").join(known, "sha256", "left_anti"))


def checked_bytes(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """`repeated` after comparing the texts behind each digest byte by byte.

    Equal texts are combined within each task, so a text with very many copies
    is compared where they lie. Different texts with one digest stop the job.
    """
    text = docs.select(normalised(F.col("text")).alias("text")).withColumn("sha256", F.sha2("text", 256))
    same = text.join(broadcast_if_small(repeated.select("sha256")), "sha256", "left_semi").distinct() \
        .groupBy("sha256").agg(F.count("*").alias("texts"))
    return repeated.join(same, "sha256").withColumn("keep_id", F.when(F.col("texts") == 1, F.col("keep_id")).otherwise(
        F.raise_error(F.lit("different texts have one SHA-256")).cast("long"))).drop("texts")


def deduplicate(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """Decide for every document (doc_id, text) whether it stays.

    Rows for which `in_snapshot` holds are the snapshot, the others a new
    batch. Of equal texts the smallest doc_id stays, wherever it is. Returns
    doc_id, keep_id, group_size, kept and text_sha256, one row per document.
    """
    rows = common.materialise(docs.select("doc_id", F.coalesce(in_snapshot, F.lit(False)).alias("_old"), "text").select(
        "doc_id", "_old", F.sha2(normalised(F.col("text")), 256).alias("sha256")), "fingerprints")
    snapshot = take_snapshot(rows.filter("_old"))
    repeated = common.materialise(repeated_texts(rows.filter("not _old"), snapshot), "repeated-texts")
    groups = common.materialise(checked_bytes(docs, repeated), "checked-texts")
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, "sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def earlier_half(docs: DataFrame) -> Column:
    """True for the lower half of the doc_id range: the documents that were there first."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= ((low + high) // 2 if low is not None else 0)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without repeats: of equal texts the smallest doc_id stays."""
    return common.without(docs, deduplicate(docs, earlier_half(docs)).filter("not kept").select("doc_id"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents: the later half of the ids against the earlier."""
    docs = common.documents(spark, data_dir)
    return deduplicate(docs, earlier_half(docs))
