from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import CLASHING
from tidelog.llm import manifest


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _path(nodes, at):
    """Root of a tree, and the nodes hashed with one of its leaves, level by level."""
    found = []
    while len(nodes) > 1:
        run = at // 3 * 3
        found.append((nodes[run:at], nodes[at + 1:run + 3]))
        nodes, at = [_hash("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], found


def _expected(rows):
    """doc_id -> (subroot, root, proof) of (doc_id, source, leaf) rows."""
    sources = {}
    for doc_id, source, leaf in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(source, []).append((doc_id, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [_path([leaf for _, leaf in sources[n]], 0)[0] for n in names]
    found = {}
    for n, name in enumerate(names):
        root, above = _path(subroots, n)
        for i, (doc_id, _) in enumerate(sources[name]):
            added = _path([leaf for _, leaf in sources[name]], i)[1] + above
            found[doc_id] = subroots[n], root, _hash("".join(x for a, b in added for x in a + b))
    return found


@pytest.mark.parametrize("sources", [{"a": 1}, {"a": 730, None: 1, "é": 3, "B": 2187, "": 4}, {"only": 729}])
def test_proofs_of_all_documents(spark, sources):
    rows, doc_id = [], 1 << 55
    for source, n in sources.items():
        for _ in range(n):
            doc_id -= 7
            rows.append((doc_id, source, _hash(f"made up {doc_id}")))
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string") \
        .withColumn("presented", F.when(F.col("doc_id") % 2 == 0, F.col("leaf")).otherwise("changed")) \
        .selectExpr("*", *[f"cast(1 as {kind}) as {name}" for name, kind in (c.split() for c in CLASHING.split(", "))])
    got, want = manifest.verify(leaves).collect(), _expected(rows)
    assert {r["doc_id"]: (r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want and len(got) == len(rows)
    assert all(r["verified"] == (r["doc_id"] % 2 == 0) == (r["folded_root"] == r["root"]) for r in got)


def test_digest_keeps_nulls_and_neighbouring_values_apart(spark):
    rows = spark.createDataFrame([(12, "é"), (1, "2é"), (None, ""), (None, None)], "a long, b string")
    assert [r[0] for r in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()] == \
        [_hash("2:122:é"), _hash("1:13:2é"), _hash("-0:"), _hash("--")]


def test_no_documents(spark):
    assert manifest.verify(spark.createDataFrame([], "doc_id long, source string, leaf string, presented string")).count() == 0
