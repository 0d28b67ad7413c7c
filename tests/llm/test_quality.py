import numpy as np

from tests.llm.made_up import documents, words
from tidelog.llm import quality
from tidelog.llm.quality import accepted, encode_passages, held_out, train, with_scores


def texts():
    good = [" ".join(words(i, 80)).capitalize() + "." for i in range(60)]
    bad = [" ".join(w + "***" for w in words(i, 80)) for i in range(60)]
    return [t for pair in zip(good, bad) for t in pair] + [None, "", "z" * 3_000_000]


def test_held_out_documents_are_told_apart(spark):
    docs = documents(spark, texts())
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(120)] + [(500, None, 0)], "doc_id long, quality int, toxic int")
    model = train(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in with_scores(docs, model, "s").filter(held_out() | (docs["doc_id"] >= 120)).collect()}
    right = [(s >= 0.3) == (i % 2 == 0) for i, s in scores.items() if i < 120]
    assert len(right) > 10 and sum(right) >= 0.9 * len(right)
    assert all(0 <= scores[i] <= 1 for i in (120, 121, 122)) and scores[120] == scores[121]
    kept = accepted(docs, labels)
    assert kept.columns == docs.columns and kept.filter("doc_id < 120 and doc_id % 2 = 1").count() <= 6


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, texts()[:4])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert accepted(docs, none).count() == 4
    assert accepted(docs.limit(0), none).count() == 0


def test_passages_cover_the_whole_text():
    assert len(encode_passages("a" * 1025)) == 2 and len(encode_passages(None)) == 1
    assert len(encode_passages("é" * 2_000_000)) == -(-4_000_000 // 1024)


def test_training_sees_all_passages_of_its_documents(spark, monkeypatch):
    seen, fit = [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda passages, *a, **k: seen.append(sorted(map(len, passages))) or fit(passages, *a, **k))
    docs = documents(spark, ["a b " * 256 * n for n in range(1, 31)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    sizes = [r["doc_id"] + 1 for r in docs.filter(~held_out()).orderBy("doc_id").collect()]
    train(docs, labels)
    train(docs, labels, max_passages=100)
    assert seen[0] == sizes and max(sizes) > 20
    assert 50 < sum(seen[1]) <= 100 and set(seen[1]) < set(sizes)


def test_words_made_of_other_letters_score_lower(spark):
    """Gibberish that differs from prose only in its letters: each is replaced by the next one."""
    common = "the house of a small river and its old bridge stand near where people walk to market in early morning light".split()
    rng = np.random.default_rng(3)
    prose = [" ".join(rng.choice(common, 60)).capitalize() + "." for _ in range(120)]
    shifted = str.maketrans("abcdefghijklmnopqrstuvwxyzT", "bcdefghijklmnopqrstuvwxyzaU")
    docs = documents(spark, [t if i % 2 == 0 else t.translate(shifted) for i, t in enumerate(prose)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["s"] for r in with_scores(docs, train(docs, labels), "s").filter(held_out()).collect()}
    good, poor = ([s for i, s in scores.items() if i % 2 == odd] for odd in (0, 1))
    assert min(good) > 0.7 and max(poor) < 0.3
