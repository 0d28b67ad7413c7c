"""Small made-up tables, with nulls, repeats, empty texts and columns whose names clash."""

CLASHING = "id long, sha256 string, score double, bucket long, block int, component long, copies long, size long"


def documents(spark, texts):
    """One document per text, ids from 0, with the columns of documents and some that clash."""
    rows = [(i, t, None, "src0", None if t is None else len(t), 1, "x", 0.5, 1, 1, 1, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")


def words(seed, n):
    """n words that only this seed gives."""
    return [f"w{seed}x{(seed * 7919 + i * i * 31 + i) % 100003}" for i in range(n)]
