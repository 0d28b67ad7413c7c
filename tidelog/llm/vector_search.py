"""Exact top-k search by inner product with a vector-approximation file.

A second table keeps one byte per component: the cell of a grid in which it
lies. Scanning that table bounds every score from above and below, so exact
vectors are read only for rows that may still be among the k best, those with
the highest bounds first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidelog.llm import common
from tidelog.sources.tables import load

NEIGHBOURS = 5
QUERY_EVERY = 50
CELLS = 256  # per component, so that a cell number fills one byte
# Approximations and queries that meet in one task, and queries scanned at once.
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK, SCANNED_AT_ONCE = 16384, 4096, 128
FOUND = "query_id long, vec_id long, bound double"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


class Grid:
    """The range of every component, cut into cells of equal width."""

    def __init__(self, least: list[int], most: list[int]) -> None:
        # Zero lies inside every range, as shorter vectors are filled up with it.
        self.low = np.minimum(np.array(least, dtype=np.int64), 0)
        self.width = (np.maximum(np.array(most, dtype=np.int64), 0) - self.low) // CELLS + 1

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that each query (row) can score with each row of `cells`, and how much less it may be."""
        q, inside = queries.astype(np.float64), (self.width - 1).astype(np.float64)
        rounding = np.abs(q) @ (np.abs(self.low) + CELLS * self.width.astype(np.float64))
        rounding *= np.finfo(np.float64).eps * (len(self.low) + 8)
        upper = (q * self.width) @ cells.T.astype(np.float64)
        upper += (q @ self.low + np.maximum(q, 0) @ inside + rounding)[:, None]
        return upper, np.abs(q) @ inside + 2 * rounding


def scan_cells(grid: Grid, queries: np.ndarray, query_ids: np.ndarray, cells: np.ndarray, ids: np.ndarray,
               k: int) -> pd.DataFrame:
    """Rows of a block that may be among the k best of a query, its own row left out, with their upper bounds."""
    found = []
    for at in range(0, len(queries), SCANNED_AT_ONCE):
        own = query_ids[at:at + SCANNED_AT_ONCE]
        upper, spread = grid.bounds(queries[at:at + SCANNED_AT_ONCE], cells)
        upper[own[:, None] == ids[None, :]] = -np.inf
        least = np.full(len(own), -np.inf)
        if len(ids) > k:  # k rows score at least this much
            least = np.partition(upper, -k, axis=1)[:, -k] - spread
        a, b = np.nonzero((upper >= least[:, None]) & (upper > -np.inf))
        found.append(pd.DataFrame({"query_id": own[a], "vec_id": ids[b], "bound": upper[a, b]}))
    return pd.concat(found)


def _approximations(rows: DataFrame, grid: Grid, k: int) -> DataFrame:
    """vec_id and cells of every row that can be a neighbour.

    Rows with equal vectors tie, so only the k + 1 smallest ids of each vector
    can be among the k neighbours of another row. This keeps a vector with very
    many copies from being a candidate as often.
    """
    def approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"], len(grid.low))
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cells": [c.tobytes() for c in grid.cells(vectors)],
                                "digest": [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in vectors]})

    made = rows.select("vec_id", "vector").mapInPandas(approximate, "vec_id long, cells binary, digest binary")
    copies = Window.partitionBy("digest").orderBy("vec_id")
    return made.dropDuplicates(["vec_id", "digest"]).withColumn("copy", F.row_number().over(copies)) \
        .filter(F.col("copy") <= k + 1).select("vec_id", "cells")


def candidates(rows: DataFrame, k: int) -> DataFrame:
    """Every (query_id, vec_id) that its block of approximations can't rule out.

    `bound` is the most it can score and `place` its rank by that within the
    query. Approximations and queries are dealt into blocks by id, and every
    pair of blocks meets in one task.
    """
    # One row per component.
    ranges = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.min("x").alias("least"), F.max("x").alias("most")).orderBy("at").collect()
    grid = Grid([r["least"] for r in ranges], [r["most"] for r in ranges])
    stored = common.materialise(_approximations(rows, grid, k), "vector-approximations")
    queries = rows.filter("is_query").dropDuplicates(["vec_id"])
    blocks = common.groups_for(stored.count(), VECTORS_PER_BLOCK)
    query_blocks = common.groups_for(queries.count(), QUERIES_PER_BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = stored.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.select("vec_id", "vector", dealt(query_blocks).alias("query_block")).withColumn("block", every(blocks))

    def scan(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "bound": []})
        cells = np.frombuffer(b"".join(block["cells"]), dtype=np.uint8).reshape(len(block), -1)
        return scan_cells(grid, _matrix(queries["vector"], len(grid.low)), queries["vec_id"].to_numpy(), cells,
                          block["vec_id"].to_numpy(), k)

    found = asked.groupBy("block", "query_block").cogroup(data.groupBy("block", "query_block")).applyInPandas(scan, FOUND)
    return found.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("bound"), "vec_id")))


def _scored(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The exact score of every (query_id, vec_id)."""
    product = F.aggregate(F.zip_with("own", "other", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"),
                          lambda total, x: total + x)
    return pairs.select("query_id", "vec_id").join(rows.select("vec_id", F.col("vector").alias("other")), "vec_id") \
        .join(rows.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("own")), "query_id") \
        .groupBy("query_id", "vec_id").agg(F.max(product).alias("score"))


def top_k(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k rows of highest integer inner product for each query row.

    `vectors` has vec_id, which names one vector, and a vector of longs; a
    shorter vector counts as filled up with zeros, and a repeated row counts
    once. Ties go to the smaller vec_id, and a row is never its own neighbour.
    An empty table gives no rows.

    Exact vectors are read twice for few rows: first for the k candidates of
    highest bound, then for all others whose bound reaches the k-th score
    found. No row beyond those can be among the k best.
    """
    common.python_tasks(vectors.sparkSession)
    rows = common.materialise(vectors.select("vec_id", "vector", is_query.alias("is_query")), "search-vectors")
    found = common.materialise(candidates(rows, k), "vector-candidates")
    first = common.materialise(_scored(found.filter(F.col("place") <= k), rows), "first-scores")
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    others = found.filter(F.col("place") > k).join(reached, "query_id").filter("bound >= reached")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.unionByName(_scored(others, rows)).withColumn("rank", F.row_number().over(order)) \
        .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest of all embeddings for every 50th, on components scaled to 1/256.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = load(spark, data_dir, "embeddings").filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(rows, F.col("vec_id") % QUERY_EVERY == 0)
