import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import documents
from tidelog.llm.dedup import build_filter, deduplicate, distinct_documents, earlier_half, may_contain

TEXTS = ["a b", "a  b", "a\n\t b", " a b", None, "", "c", " ", "c", "a b ", "x" * 200_000, "x" * 200_000, "C", "a b"]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000, 20_000])
def test_filter_keeps_all_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 64, n + 20_000, dtype=np.uint64)
    fuse = build_filter(keys[:n])
    assert may_contain(fuse, keys[:n]).all()
    assert may_contain(fuse, keys[n:]).mean() < 0.02


@pytest.mark.parametrize("split", ["half", "all", "none", "odd"])
def test_groups_of_equal_texts_wherever_the_snapshot_ends(spark, split):
    docs = documents(spark, TEXTS)
    old = {"half": earlier_half(docs), "all": F.lit(True), "none": F.lit(False), "odd": F.col("doc_id") % 2 == 1}[split]
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in TEXTS]
    groups = {t: [i for i, other in enumerate(plain) if other == t] for t in plain}
    assert {tuple(r) for r in deduplicate(docs, old).collect()} == {
        (i, groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in enumerate(plain)}


def test_distinct_documents_keep_their_columns(spark):
    docs = documents(spark, TEXTS)
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 3, 4, 6, 7, 9, 10, 12}
    assert distinct_documents(docs.limit(0)).count() == 0
