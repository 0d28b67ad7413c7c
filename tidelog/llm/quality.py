"""A quality classifier that learns from document labels which passages matter.

Every passage of a text is encoded by its runs of three letters, by how kinds of
characters follow each other and by how its words repeat. Gated attention weighs the passages of a document, and a
logistic layer scores their weighted mean; both are learned together from
labels of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelog.llm import common
from tidelog.sources.tables import load

PASSAGE_BYTES = 1024
# Bounds of what is fitted on: labelled documents, each with all its passages, and passages of them all.
TRAINING_DOCUMENTS = 3000
TRAINING_PASSAGES = 100_000
ACCEPTED = 0.3
_BLOCK = 1024 * PASSAGE_BYTES
_SCORED_TOGETHER = 4096  # passages

# Classes of bytes: letters of either case, digits, blanks, line ends, marks that
# close a sentence, marks inside one, quotes and brackets, other symbols, non-ASCII.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".?", ",;:-",
            "!", "\"'()[]{}<>", "|")
N_CLASSES = len(_CLASSES) + 2
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.int64)
_CLASS_OF[128:] = len(_CLASSES) + 1
for _n, _chars in enumerate(_CLASSES):
    _CLASS_OF[list(_chars.encode())] = _n
# Runs of three lower-case letters, word ends included, share this many hashed features.
LETTER_RUNS = 128
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[128:] = np.arange(128, 256)
for _c in range(ord("a"), ord("z") + 1):
    _LETTER[[_c, _c - 32]] = _c
FEATURES = N_CLASSES * N_CLASSES + LETTER_RUNS + 3


def _shares(features: np.ndarray, passages: np.ndarray, count: int, size: int) -> np.ndarray:
    """Square roots of how often each feature occurs in its passage, as a share."""
    found = np.bincount(passages * size + features, minlength=count * size).reshape(count, size)
    return np.sqrt(found / np.maximum(1, found.sum(axis=1, keepdims=True)))


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage of 1024 bytes; an empty text is one empty passage."""
    data = (text or "").encode("utf-8", "replace")
    parts = []
    for at in range(0, max(1, len(data)), _BLOCK):
        block = data[at:at + _BLOCK]
        codes = np.frombuffer(block, dtype=np.uint8)
        kinds, letters = _CLASS_OF[codes], _LETTER[codes]
        count, passage = max(1, -(-len(block) // PASSAGE_BYTES)), np.arange(len(block)) // PASSAGE_BYTES
        runs = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1) >> np.uint32(25)
        rows = np.zeros((count, FEATURES), dtype=np.float32)
        rows[:, :N_CLASSES ** 2] = _shares(kinds[:-1] * N_CLASSES + kinds[1:], passage[1:], count, N_CLASSES ** 2)
        rows[:, N_CLASSES ** 2:-3] = _shares(runs, passage[2:], count, LETTER_RUNS)
        for i in range(count):
            words = block[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES].split()
            if words:
                rows[i, -3:] = (len(set(words)) / len(words), sum(map(bytes.__eq__, words, words[1:])) / len(words),
                                min(1.0, len(words) / 256))
        parts.append(rows)
    return np.concatenate(parts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passages and a logistic score of their weighted mean."""

    mean: np.ndarray
    scale: np.ndarray
    content: np.ndarray  # tanh branch, hidden x features
    gate: np.ndarray  # sigmoid branch
    weigh: np.ndarray
    score: np.ndarray
    bias: float

    def forward(self, h: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Score of each document whose passages begin at `starts` in standardised `h`."""
        t, s = np.tanh(h @ self.content.T), _sigmoid(h @ self.gate.T)
        e = (t * s) @ self.weigh
        sizes = np.diff(np.append(starts, len(h)))
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return _sigmoid(z @ self.score + self.bias), z, a, t, s, sizes

    def predict(self, passages: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, passages)])[:-1]
        return self.forward((np.concatenate(passages) - self.mean) / self.scale, starts)[0]


def fit(passages: list[np.ndarray], labels: np.ndarray, hidden: int = 12, steps: int = 150,
        rate: float = 0.03, decay: float = 1e-3) -> AttentionModel:
    """Train on documents' passages and their 0/1 labels (Adam on the log loss, full batches)."""
    x = np.concatenate(passages)
    starts = np.cumsum([0, *map(len, passages)])[:-1]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.01
    h, rng = (x - mean) / scale, np.random.default_rng(7)
    wide = lambda: rng.normal(0, 1 / np.sqrt(FEATURES), (hidden, FEATURES)).astype(np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    m = AttentionModel(mean, scale, wide(), wide(), rng.normal(0, 0.1, hidden).astype(np.float32),
                       np.zeros(FEATURES, dtype=np.float32), float(np.log(share / (1 - share))))
    names = ("content", "gate", "weigh", "score", "bias")
    first, second = {n: 0.0 for n in names}, {n: 0.0 for n in names}
    for step in range(1, steps + 1):
        p, z, a, t, s, sizes = m.forward(h, starts)
        error = (p - labels) / len(labels)
        gain = np.repeat(error, sizes) * (h @ m.score)
        de = a * (gain - np.repeat(np.add.reduceat(a * gain, starts), sizes))
        dg = de[:, None] * m.weigh
        slopes = {"content": (dg * s * (1 - t * t)).T @ h, "gate": (dg * t * s * (1 - s)).T @ h, "weigh": (t * s).T @ de,
                  "score": z.T @ error + decay * m.score, "bias": error.sum()}
        for n, slope in slopes.items():
            first[n] = 0.9 * first[n] + 0.1 * slope
            second[n] = 0.99 * second[n] + 0.01 * slope * slope
            move = first[n] / (1 - 0.9 ** step) / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-8)
            setattr(m, n, getattr(m, n) - rate * move)
    return m


def held_out() -> Column:
    """Documents kept out of training: a fifth, by the CRC-32 of the id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
          max_passages: int = TRAINING_PASSAGES) -> AttentionModel:
    """Fit on at most `max_documents` labelled documents outside the held-out fifth.

    Any passage may decide a label, so documents take part with all passages or
    not at all: those that would exceed `max_passages` in total are left out.
    The sample is chosen by a hash of doc_id and so is the same in every run.
    Null labels take no part; without any label every text scores 0.5.
    """
    common.python_tasks(docs.sparkSession)
    sample = labels.filter(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [encode_passages(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "passages": [r.tobytes() for r in rows]})

    encoded = common.materialise(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(
        encode, "doc_id long, quality long, passages binary"), "training-passages")
    sizes = encoded.groupBy("doc_id").agg((F.sum(F.octet_length("passages")) / (4 * FEATURES)).cast("long").alias("n")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    left, chosen = max_passages, []
    for doc_id, n in sizes:
        if n <= left:
            left -= n
            chosen.append(doc_id)
    found = (encoded if len(chosen) == len(sizes) else encoded.filter(F.col("doc_id").isin(chosen))).collect()
    if not found:
        return fit([encode_passages("")], np.array([0.5]), steps=1)
    found.sort(key=lambda r: r["doc_id"])
    return fit([np.frombuffer(r["passages"], dtype=np.float32).reshape(-1, FEATURES) for r in found],
               np.array([r["quality"] for r in found], dtype=np.float32))


def with_scores(docs: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """Add `column`, the probability of good quality, from all passages of each text."""
    common.python_tasks(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores, waiting = [], []
            for text in texts:
                waiting.append(encode_passages(text))
                if sum(map(len, waiting[-64:])) >= _SCORED_TOGETHER or len(waiting) >= 512:
                    scores, waiting = [*scores, model.predict(waiting)], []
            scores += [model.predict(waiting)] if waiting else []
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return docs.withColumn(column, score("text"))


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = ACCEPTED) -> DataFrame:
    """The documents that score at least `threshold`, with their columns unchanged."""
    scored = with_scores(docs, train(docs, labels), "_quality_score")
    return scored.filter(F.col("_quality_score") >= threshold).select(*docs.columns)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    docs = common.documents(spark, data_dir).select("doc_id", "text")
    model = train(docs, load(spark, data_dir, "labels"))
    return with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
