import zlib
from itertools import combinations_with_replacement

from tests.llm.made_up import documents, words
from tidelog.llm.sharding import minimax_cuts, shard


def largest(sizes, cuts):
    return max(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)]))


def test_no_other_cuts_have_a_smaller_largest_shard():
    for sizes in ([5, 1, 1, 1, 9, 2, 2], [1] * 9, [100, 1, 1], [3, 3, 3, 3, 50, 3], [7]):
        for shards in (1, 2, 3, 4):
            cuts = minimax_cuts(sizes, shards)
            assert len(cuts) == shards and cuts == sorted(cuts)
            every = combinations_with_replacement(range(1, len(sizes) + 1), shards - 1)
            assert largest(sizes, cuts) == min(largest(sizes, [0, *c]) for c in every)


def test_copies_share_a_shard_and_slots_have_no_gaps(spark):
    texts = [None, "", *(" ".join(words(i % 150, 5 + i % 40)) for i in range(300))]
    rows = shard(documents(spark, texts), shards=6).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    place = {}
    for r in rows:
        assert place.setdefault(texts[r["doc_id"]] or "", r["shard"]) == r["shard"]
    for s in range(6):
        own = [r for r in rows if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) * 6 / sum(r["size"] for r in rows) - 1) < 0.15
    assert shard(documents(spark, []), shards=6).count() == 0
