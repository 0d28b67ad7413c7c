"""A Merkle tree over a dataset, with a proof for every document.

The documents of a source are the leaves of a tree in which every node is the
hash of up to three consecutive nodes below it; the roots of all sources are
the leaves of one more tree. A tree is cut into superblocks of 729 leaves.
Each is reduced to one node, these nodes again, until one is left. Then the
way back down: every superblock meets the nodes that its leaves need from
outside, and one task finishes the proofs of all its leaves.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidelog.llm import common

CHILDREN = 3
BLOCK_LEVELS = 6
BLOCK = CHILDREN ** BLOCK_LEVELS

NODES = "tree string, place long, of long, node string"
OUTER = "tree string, block long, outer string, subroot string, root string"
PROVEN = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_digest(*values: Column) -> Column:
    """Hash of a row's values: each as its UTF-8 length, a colon and itself; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: int) -> int:
    """How often a superblock in a tree of so many nodes is reduced."""
    return next((n for n in range(BLOCK_LEVELS) if CHILDREN ** n >= nodes), BLOCK_LEVELS)


def reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """Consecutive nodes, and the nodes of every level above them."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([_hash("".join(tree[-1][i:i + CHILDREN])) for i in range(0, len(tree[-1]), CHILDREN)])
    return tree


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    """On each level up from a leaf, the nodes hashed with it: those on its left and those on its right."""
    found = []
    for level in tree[:-1]:
        run = at - at % CHILDREN
        found.append(("".join(level[run:at]), "".join(level[at + 1:run + CHILDREN])))
        at //= CHILDREN
    return found


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def _upper_levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of some trees, then the nodes left of them after each reduction, down to one a tree."""
    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        of = int(group["of"].iat[0])
        nodes = group.sort_values("place")["node"].tolist()
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "place": group["block"].iloc[:1], "of": -(-of // BLOCK),
                             "node": reduced(nodes, levels_of(of))[-1][0]})

    levels = [leaves]
    while (levels[-1].agg(F.max("of")).first()[0] or 1) > 1:
        levels.append(common.materialise(
            _blocks(levels[-1]).select("tree", "block", "place", "of", "node").groupBy("tree", "block").applyInPandas(reduce, NODES),
            "tree-nodes"))
    return levels


def _handed_down(nodes: DataFrame, outer: DataFrame, is_subroot: bool = False) -> DataFrame:
    """What the superblock below each node needs from outside: the node's own siblings and those further up."""
    def extend(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place", ignore_index=True)
        tree, top = reduced(own["node"].tolist(), levels_of(int(own["of"].iat[0]))), above.iloc[0]
        paths = ["".join(f"{a}:{b} " for a, b in siblings(tree, i)) + top["outer"] for i in range(len(own))]
        return pd.DataFrame({"tree": own["below"], "block": own["under"], "outer": paths,
                             "subroot": own["node"] if is_subroot else top["subroot"], "root": top["root"]})

    return _blocks(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(extend, OUTER)


def verify(leaves: DataFrame) -> DataFrame:
    """Build the manifest of (doc_id, source, leaf) and check a received copy of every document against it.

    `leaf` is the digest of a document, `presented` that of the copy. Leaves
    stand in the order of doc_id (equal ones by digest) within their source, a
    null source before all others. Returns doc_id, leaf, subroot (of the
    source), root, proof_sha256 (hash of all nodes that the proof adds),
    folded_root (what the proof makes of the copy) and verified. An empty
    table gives no rows; a single document is its own root.
    """
    common.python_tasks(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    named = common.materialise(leaves.select("doc_id", tree.alias("tree"), F.col("leaf").alias("node"), "presented"), "leaves")
    placed = common.materialise(common.numbered(named, ["tree"], ["doc_id", "node"], "leaf-ranges"), "placed-leaves")
    levels = _upper_levels(placed)

    subroots = common.numbered(levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("below"), "node"), ["all"],
                               ["below"], "subroots").select(F.col("all").alias("tree"), "below", F.lit(0).alias("under"), "place", "of", "node")
    sources = _upper_levels(common.materialise(subroots, "placed-subroots"))
    outer = sources[-1].select("tree", F.col("place").alias("block"), F.lit("").alias("outer"), F.lit("").alias("subroot"),
                               F.col("node").alias("root"))
    for nodes in sources[:0:-1]:
        outer = _handed_down(nodes.withColumn("below", F.col("tree")).withColumn("under", F.col("place")), outer)
    outer = _handed_down(sources[0], outer, is_subroot=True)
    for nodes in levels[:0:-1]:
        outer = _handed_down(nodes.withColumn("below", F.col("tree")).withColumn("under", F.col("place")), outer)

    def prove(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place", ignore_index=True)
        block, top = reduced(own["node"].tolist(), levels_of(int(own["of"].iat[0]))), above.iloc[0]
        outside = [tuple(level.split(":")) for level in top["outer"].split()]
        outside_text = top["outer"].replace(":", "").replace(" ", "")
        proofs, folded = [], []
        for i, digest in enumerate(own["presented"]):
            inside = siblings(block, i)
            proofs.append(_hash("".join(a + b for a, b in inside) + outside_text))
            for left, right in inside + outside:
                digest = _hash(left + digest + right)
            folded.append(digest)
        return pd.DataFrame({"doc_id": own["doc_id"], "leaf": own["node"], "subroot": top["subroot"], "root": top["root"],
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == top["root"] for f in folded]})

    named = _blocks(placed).withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would round ids beside a null
    return named.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(prove, PROVEN) \
        .withColumn("doc_id", F.col("doc_id").cast("long"))
