"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with one set of shingles are one entry, so copies cost nothing later.
2. Entries that share a band of MinHash values become candidates, block by block.
3. Bayesian pruning compares the pairs' MinHash values step by step and drops
   a pair once it is too improbable that its similarity reaches the threshold.
4. Candidates that hang together are gathered, and every similarity among them
   is computed exactly from the shingles, again in blocks.

Inside a block, pairs are rows and columns of a matrix; none becomes a row of a
table. What leaves a block is one link per entry and the number of its links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelog.llm import common
from tidelog.llm.components import components
from tidelog.operators.joins import broadcast_if_small

WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares none of the bands with a probability of 3 in a million.
BANDS, ROWS_PER_BAND = 32, 5
# A pair is dropped when its similarity reaches the threshold with less than this probability.
TOLERANCE = 1e-4
COMPARED_AT_ONCE = 32
BLOCK = 512
_TEXT_BLOCK = 1 << 20

# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words, so each character is one.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff]")
_MAYBE_UNSPACED = re.compile(b"[\xe0\xe1\xe3-\xe9\xef\xf0]")  # first bytes of these characters in UTF-8
_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_STEPS = BANDS * ROWS_PER_BAND
_MULTIPLIERS = (np.random.default_rng(11).integers(0, 1 << 31, _STEPS, dtype=np.uint32) * 2 + 1).astype(np.uint32)
_ADDED = np.random.default_rng(12).integers(0, 1 << 32, _STEPS, dtype=np.uint32)


# --- shingles and MinHash -------------------------------------------------------

@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
        down = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    return up, down


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of `words` words.

    Words are lower-case runs of letters and digits, and single characters in
    scripts without blanks. A text with fewer words is one run; a text without
    words has none.
    """
    low = (text or "").lower()
    data = low.encode("utf-8", "replace")
    if not low.isascii() and _MAYBE_UNSPACED.search(data):
        data = _UNSPACED.sub(r" \g<0> ", low).encode("utf-8", "replace")
    parts = data.translate(_SEPARATORS).split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    found, at, size = [], 0, 1 << 17  # words hashed together
    while at == 0 or at + words <= len(parts):
        found.append(_run_hashes(parts[at:at + size + words - 1], words))
        at += size
    return np.unique(np.concatenate(found))


def _run_hashes(parts: list[bytes], words: int) -> np.ndarray:
    data = b" ".join(parts)
    size = 1 << max(16, len(data).bit_length())
    up, down = _powers(size)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(parts)) - 1
    starts, ends = starts[:len(starts) - span], ends[span:]
    with np.errstate(over="ignore"):
        total = np.concatenate([[np.uint64(0)], np.cumsum((np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
        h = (total[ends] - total[starts]) * down[starts]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest of each of 160 hashes over a set; the set must not be empty."""
    folded, least = (hashes >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(folded), 1024):
        with np.errstate(over="ignore"):
            part = (np.multiply.outer(_MULTIPLIERS, folded[at:at + 1024]) + _ADDED[:, None]).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def _bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature; the band's number is part of it."""
    with np.errstate(over="ignore"):
        h = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_BASE)
        for column in signature.reshape(BANDS, ROWS_PER_BAND).T.astype(np.uint64):
            h = (h ^ column) * np.uint64(0xBF58476D1CE4E5B9)
            h ^= h >> np.uint64(29)
    return h.view(np.int64)


# --- Bayesian pruning -----------------------------------------------------------

@lru_cache
def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """Fewest equal values among `compared` that leave the threshold probable enough.

    With every similarity equally likely at first, m matches of n leave a
    Beta(m + 1, n - m + 1) distribution, whose upper tail is a binomial sum.
    """
    n = compared + 1
    tail = 0.0
    for m in range(n):
        tail += math.comb(n, m) * similarity ** m * (1 - similarity) ** (n - m)  # P(Binomial(n, t) <= m)
        if tail >= tolerance:
            return m
    return compared


def probable_pairs(left: np.ndarray, right: np.ndarray, similarity: float = SIMILARITY,
                   tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures, as rows of `left` and `right`, that survive the pruning."""
    equal = np.zeros((len(left), len(right)), dtype=np.int16)
    for k in range(COMPARED_AT_ONCE):
        equal += left[:, k, None] == right[None, :, k]
    a, b = np.nonzero(equal >= least_matches(COMPARED_AT_ONCE, similarity, tolerance))
    equal = equal[a, b]
    for at in range(COMPARED_AT_ONCE, left.shape[1], COMPARED_AT_ONCE):
        step = slice(at, at + COMPARED_AT_ONCE)
        equal = equal + np.concatenate([(left[a[i:i + 65536], step] == right[b[i:i + 65536], step]).sum(axis=1)
                                        for i in range(0, max(1, len(a)), 65536)])
        stay = equal >= least_matches(min(at + COMPARED_AT_ONCE, left.shape[1]), similarity, tolerance)
        a, b, equal = a[stay], b[stay], equal[stay]
    return a, b


# --- blocks ---------------------------------------------------------------------

def in_blocks(members: DataFrame, group: str, size: int = BLOCK) -> DataFrame:
    """Deal the members (id) of every group with two or more into pairs of blocks.

    Adds `left` and `right`; every pair of members meets in one (group, left,
    right). Groups of up to `size` members are one block, so only larger ones
    are repeated.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("_members")).filter("_members > 1")
    counts = common.materialise(counts.withColumn("_blocks", F.ceil(F.col("_members") / size).cast("int")), "group-sizes")
    dealt = members.join(counts, group).withColumn("_block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    return dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumns({"left": F.least("_block", "_other"), "right": F.greatest("_block", "_other")}) \
        .withColumn("block", F.col("_block")).drop("_members", "_blocks", "_block", "_other")


def _hubs(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of n nodes is connected with through the edges a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _candidate_links(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between entries of a bucket that survive the pruning, as stars."""
    for batch in rows:
        found = []
        for left, right, members in zip(batch["left"], batch["right"], batch["members"]):
            members = sorted(members, key=lambda m: m["id"])
            ids = np.array([m["id"] for m in members], dtype=np.int64)
            prints = np.stack([np.frombuffer(m["signature"], dtype=np.uint32) for m in members])
            block = np.array([m["block"] for m in members])
            one, two = np.flatnonzero(block == left), np.flatnonzero(block == right)
            a, b = probable_pairs(prints[one], prints[two])
            hub = _hubs(one[a], two[b], len(ids))
            found.append(np.stack([ids, ids[hub]], axis=1)[hub != np.arange(len(ids))])
        yield pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64), columns=["a", "b"])


def similar(left: list[np.ndarray], right: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """Which sets of `left` (rows) and `right` (columns) reach the similarity, exactly."""
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :]
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    values, column, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    often = np.cumsum(times > 1) - 1  # a shingle of one set alone adds to no intersection
    keep = times[column] > 1
    owner, column, shared = owner[keep], often[column[keep]], np.zeros(sizes.shape, dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [at, at + 4096])
        present = np.zeros((len(left) + len(right), 4096), dtype=np.float32)
        present[owner[low:high], column[low:high] - at] = 1
        shared += present[:len(left)] @ present[len(left):].T
    return shared >= similarity * (sizes - shared) - 1e-6


def _exact_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of one pair of blocks: for each entry its hub, and how many rows it is linked with."""
    group = group.sort_values("id")
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
    one = np.flatnonzero(group["block"] == group["left"].iloc[0])
    two = np.flatnonzero(group["block"] == group["right"].iloc[0])
    links = np.zeros(len(ids), dtype=np.int64)
    if not len(one) or not len(two):
        return pd.DataFrame({"a": ids, "b": ids, "links": links})
    near = similar([sets[i] for i in one], [sets[i] for i in two])
    near &= one[:, None] != two[None, :]
    links[one] += near @ copies[two]
    if group["left"].iloc[0] != group["right"].iloc[0]:
        links[two] += copies[one] @ near
    a, b = np.nonzero(near)
    return pd.DataFrame({"a": ids, "b": ids[_hubs(one[a], two[b], len(ids))], "links": links})


# --- the join -------------------------------------------------------------------

def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of every document (doc_id, text).

    Two documents are linked if their shingle sets have a Jaccard similarity
    of 0.8 or more; a class is what links hold together. Returns doc_id,
    class_id (the smallest doc_id of the class) and links (how many other
    documents it is linked with, copies included). Documents without any word,
    nulls included, are copies of each other.
    """
    common.python_tasks(docs.sparkSession)

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            signatures = [minhash(s) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "set_key": [_set_key(s) for s in sets],
                "signature": [None if s is None else s.tobytes() for s in signatures],
                "bands": [[] if s is None else _bands(s) for s in signatures]})

    rows = common.materialise(docs.select("doc_id", "text").mapInPandas(
        prints, "doc_id long, set_key binary, signature binary, bands array<long>"), "shingle-prints")
    entries = common.materialise(rows.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies")), "shingle-sets")
    only = rows.join(entries.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    buckets = in_blocks(only.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")), "bucket")
    signed = buckets.join(rows.select(F.col("doc_id").alias("id"), "signature"), "id")
    candidates = signed.groupBy("bucket", "left", "right").agg(
        F.collect_list(F.struct("id", "block", "signature")).alias("members")) \
        .select("left", "right", "members").mapInPandas(_candidate_links, "a long, b long")
    groups = components(candidates)
    links = common.materialise(_verified(docs, groups, entries), "near-links")
    classes = components(links.select("a", "b")).withColumnRenamed("node", "id")
    linked = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("near"))
    classes = common.materialise(entries.join(classes, "id", "left").join(linked, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).cast("long").alias("links")), "near-classes")
    return rows.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class_id", "links")


def _set_key(hashes: np.ndarray) -> bytes:
    import hashlib
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _verified(docs: DataFrame, groups: DataFrame, entries: DataFrame) -> DataFrame:
    """Exact links among the candidates of each group; their shingles are made anew from the texts."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingles(t).tobytes() for t in batch["text"]]})

    nodes = common.materialise(groups.select(F.col("node").alias("id"), "component"), "candidates")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(broadcast_if_small(nodes.select("id")), "id", "left_semi")
    made = texts.mapInPandas(sets, "id long, shingles binary")
    dealt = in_blocks(nodes, "component").join(entries.select("id", "copies"), "id").join(made, "id")
    return dealt.groupBy("component", "left", "right").applyInPandas(_exact_links, "a long, b long, links long")


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate of smaller doc_id in their class."""
    gone = near_duplicates(docs).filter("doc_id != class_id").select("doc_id")
    return common.without(docs, gone)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return near_duplicates(common.documents(spark, data_dir))
