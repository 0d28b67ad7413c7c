import numpy as np

from tests.llm.made_up import documents, words
from tidelog.llm import near_duplicates as near
from tidelog.llm.components import components


def variants(seed, n, count):
    """A text and copies of it that differ in one word each."""
    base = words(seed, n)
    return [" ".join(base)] + [" ".join([*base[:i * 3], f"changed{i}", *base[i * 3 + 1:]]) for i in range(1, count)]


def test_classes_and_links_equal_those_of_all_pairs(spark):
    texts = [None, "", "...", "one two", "One, two!", *variants(1, 120, 9), *variants(2, 60, 6), " ".join(words(3, 30)),
             " ".join(words(1, 120)), "same " * 50, "same " * 90, " ".join(words(4, 200_0))]
    sets = [set(near.shingles(t).tolist()) for t in texts]
    linked = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j, b in enumerate(sets) if linked(a, b)) for a in sets]
    expected = {(i, label[i], sum(linked(a, b) for b in sets) - 1) for i, a in enumerate(sets)}
    docs = documents(spark, texts)
    assert {tuple(r) for r in near.near_duplicates(docs).collect()} == expected
    kept = near.first_of_each_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(label)
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_meet_in_blocks(spark):
    ids = spark.range(50).selectExpr("id", "id % 2 * 7 as g")
    rows = near.in_blocks(ids, "g", size=6).collect()
    met = {(a["id"], b["id"]) for a in rows for b in rows if (a["g"], a["left"], a["right"]) == (b["g"], b["left"], b["right"])
           and a["block"] == a["left"] and b["block"] == b["right"]}
    assert all((a, b) in met or (b, a) in met for a in range(50) for b in range(50) if a % 2 == b % 2)


def test_pruning_keeps_similar_pairs_and_drops_others():
    base = np.arange(1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    prints = np.stack([near.minhash(base[a:a + 500]) for a in (0, 40, 300)])  # similarities .85, .25, .32
    a, b = near.probable_pairs(prints, prints)
    assert {(0, 1), (1, 0)} <= set(zip(a, b)) and not {(0, 2), (1, 2)} & set(zip(a, b))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (3, 2)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}


def test_scripts_without_blanks_are_cut_into_characters():
    for first in (0x4E00, 0x0E01):
        text = "".join(chr(first + i * i % 40) + chr(first + i % 41) for i in range(300))
        a, b = (set(near.shingles(t).tolist()) for t in (text, text[:299] + "x" + text[300:]))
        assert 0.95 < len(a & b) / len(a | b) < 1
    assert len(near.shingles("東京タワー 2020")) == 2 and len(near.shingles("tiếng việt có dấu cách")) == 1
