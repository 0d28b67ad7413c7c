"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidelog.llm import common


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that occurs in `edges` (a long, b long).

    Returns node and component, the smallest node of the component. Edges are
    turned towards ever smaller neighbours until every component is a star:
    first each node's larger neighbours, then its smaller ones, are tied to
    the smallest. Rounds grow with the logarithm of the longest path, each
    round is a written table, and no component is gathered in one task.
    """
    links = _written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v"))
    total = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _tied(both, both.filter("v > u"))
        links = _written(_tied(large, large, with_self=True))
        before, total = total, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if before == total:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _written(links: DataFrame) -> DataFrame:
    return common.materialise(links.distinct(), "component-links")


def _tied(seen: DataFrame, moved: DataFrame, with_self: bool = False) -> DataFrame:
    """Tie each v of `moved` to the smallest node that its u sees, u included.

    The smallest nodes are written first. With its size known, the table is
    broadcast while small; beyond that the join reads plain shuffles, of which
    adaptive execution can split the one that holds a hub's many links.
    """
    least = common.materialise(seen.groupBy("u").agg(F.min("v").alias("least")).select(
        "u", F.least("u", "least").alias("least")), "component-least")
    tied = moved.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    if with_self:
        tied = tied.unionByName(least.withColumnRenamed("least", "v"))
    return tied.filter("u > v")
