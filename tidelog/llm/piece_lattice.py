"""The n best segmentations of texts into the pieces of a SentencePiece model.

A forward Viterbi pass gives the best score of every prefix. Segmentations are
then built from the end of the text: the score so far plus the best score of
what is left is exact, so an A* search finds them best first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from itertools import count
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelog.llm import common

SPACE = "▁"
BEST = 3
REMEMBERED_UNITS = 1_000_000
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_YIELD_BYTES = 8 << 20
_NEVER = float("-inf")
_MARKS = ".,;:!?"
ENCODED = "doc_id long, rank int, score double, ids binary"
DIGESTS = "doc_id long, rank int, score double, pieces long, ids_crc32 long, text_crc32 long"

_lattices: dict[int, "Lattice"] = {}


class Lattice:
    """Pieces and their log-probabilities.

    A unigram model brings its own scores. A BPE model only keeps the order of
    its merges; pieces then get the log-probability that Zipf's law gives to
    their place in that order, so the best segmentation is the likeliest under
    these scores and not the one that the model's own merges lead to. Characters without a piece fall back to bytes.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], byte_score: float):
        self.pieces, self.byte_ids, self.byte_score = pieces, byte_ids, byte_score
        self.longest = max(map(len, pieces), default=1)
        # By characters: what may follow, and the score and ids of the piece that ends there.
        self.follow: dict[str, tuple[dict, tuple | None]] = {}
        for text in sorted(pieces, key=len):
            node = self.follow
            for c in text[:-1]:
                node = node.setdefault(c, ({}, None))[0]
            below = node[text[-1]][0] if text[-1] in node else {}
            node[text[-1]] = below, (pieces[text][1], pieces[text][:1])
        self.neighbours = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        # Where no piece goes on after a word, words are lattices of their own.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.known: dict[str, tuple[bytes, float, float]] = {}

    @classmethod
    def of_model(cls, model: bytes) -> "Lattice":
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_proto=model)
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i)
        scores = {i: sp.get_score(i) for i in range(sp.get_piece_size()) if not special(i)}
        merges = all(float(s).is_integer() for s in scores.values())  # places instead of log-probabilities
        if merges:
            order = {i: r for r, i in enumerate(sorted(scores, key=lambda i: -scores[i]), 1)}
            total = log(sum(1 / r for r in order.values()))
            scores = {i: -log(r) - total for i, r in order.items()}
        byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls({sp.id_to_piece(i): (i, s) for i, s in scores.items()}, byte_ids, min(scores.values()) - 10)

    def edges(self, unit: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Start, score and ids of every piece that ends at `end`."""
        for start in range(max(0, end - self.longest), end):
            if piece := self.pieces.get(unit[start:end]):
                yield start, piece[1], piece[:1]
        if unit[end - 1] not in self.pieces:
            data = unit[end - 1].encode("utf-8", "replace")
            yield end - 1, self.byte_score * len(data), tuple(self.byte_ids[b] for b in data)

    def forward(self, unit: str) -> tuple[list[float], list[float], list[tuple[int, tuple[int, ...]]]]:
        """Best and second best score of every prefix, and the start and ids of the best's last piece."""
        size, root, pieces = len(unit), self.follow, self.pieces
        best, second, last = [0.0] + [_NEVER] * size, [_NEVER] * (size + 1), [(0, ())] * (size + 1)

        def reach(end: int, start: int, score: float, ids: tuple[int, ...]) -> None:
            total = best[start] + score
            if total > best[end]:
                second[end] = max(best[end], second[start] + score)
                best[end], last[end] = total, (start, ids)
            else:
                second[end] = max(second[end], total)

        for start in range(size):
            if unit[start] not in pieces:
                *_, (_, score, ids) = self.edges(unit, start + 1)
                reach(start + 1, start, score, ids)
            first, next_best, end, following = best[start], second[start], start, root
            for c in unit[start:start + self.longest]:
                node = following.get(c)
                if node is None:
                    break
                following, piece = node
                end += 1
                if piece:
                    total = first + piece[0]
                    if total > best[end]:
                        behind = next_best + piece[0]
                        second[end] = best[end] if best[end] > behind else behind
                        best[end], last[end] = total, (start, piece[1])
                    elif total > second[end]:
                        second[end] = total
        return best, second, last

    def n_best(self, unit: str, n: int) -> list[tuple[float, bytes]]:
        """Up to n segmentations, best first, as score and little-endian 32-bit ids."""
        best, _, _ = self.forward(unit)
        serial, found, visits = count(), [], [0] * (len(unit) + 1)
        agenda = [(-best[-1], len(unit), next(serial), 0.0, None)]  # of equals, that nearest to the start first
        while agenda and len(found) < n:
            _, at, _, after, path = heappop(agenda)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((after, np.array(ids, dtype="<u4").tobytes()))
            elif visits[at] < n:  # the n best never pass a point with more than n different rests
                visits[at] += 1
                for start, score, ids in self.edges(unit, at):
                    heappush(agenda, (-(best[start] + score + after), start, next(serial), score + after, (ids, path)))
        return found

    def look_up(self, unit: str) -> tuple[bytes, float, float]:
        """Ids and score of a unit's best segmentation, and how far the second best is behind."""
        if (known := self.known.get(unit)) is None:
            if len(self.known) >= REMEMBERED_UNITS:
                self.known = {}
            if len(unit) > 1 and unit[-1] in _MARKS and unit[-2:] not in self.neighbours:  # no piece reaches over
                word, mark = self.look_up(unit[:-1]), self.look_up(unit[-1])
                known = (word[0] + mark[0], word[1] + mark[1], min(word[2], mark[2]))
            else:
                best, second, last = self.forward(unit)
                ids, at = [], len(unit)
                while at:
                    ids += reversed(last[at][1])
                    at = last[at][0]
                known = (array("I", reversed(ids)).tobytes(), best[-1], best[-1] - second[-1])
            self.known[unit] = known
        return known

    def encode(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations of a text, which gets a space in front and spaces as marks.

        The n best change at most n - 1 words, and only those whose second
        best is least behind, so only these are searched further.
        """
        marked = (SPACE + text if text else "").replace(" ", SPACE)
        units = _UNIT.findall(marked) if self.by_word else [marked] if marked else []
        get = self.known.get
        parts = [get(u) or self.look_up(u) for u in units]
        ids, scores, gaps = map(list, zip(*parts)) if parts else ([], [], [])
        score, close = sum(scores), []
        while gaps and len(close) < n - 1 and (least := min(gaps)) < -_NEVER:
            close.append(gaps.index(least))
            gaps[close[-1]] = -_NEVER
        chosen = [(0.0, ())]  # loss, and changes as (place, ids)
        for i in close:
            options = self.n_best(units[i], n)
            chosen = nsmallest(n, ((loss + options[0][0] - s, changes + (((i, new),) if r else ()))
                                   for loss, changes in chosen for r, (s, new) in enumerate(options)), key=lambda x: x[0])
        out = []
        for loss, changes in chosen:
            own = ids.copy() if changes else ids
            for i, new in changes:
                own[i] = new
            out.append((score - loss, b"".join(own)))
        return out


def piece_bytes(pieces: list[str]) -> np.ndarray:
    """What each of a model's pieces, given by id, adds to a text."""
    return np.array([bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(SPACE, " ").encode()
                     for p in pieces], dtype=object)


def _model_bytes(model: bytes) -> np.ndarray:
    from sentencepiece import SentencePieceProcessor
    sp = SentencePieceProcessor(model_proto=model)
    return piece_bytes(["" if sp.is_control(i) else sp.id_to_piece(i) for i in range(sp.get_piece_size())])


def joined(ids: bytes, data: np.ndarray) -> str:
    """The text that ids stand for, without the space that encoding puts in front."""
    return b"".join(data[np.frombuffer(ids, dtype="<u4")].tolist()).decode("utf-8", "replace")[1:]


def decode(ids: bytes, pieces: list[str]) -> str:
    """The text that ids stand for; `pieces` are the model's pieces by id."""
    return joined(ids, piece_bytes(pieces))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add `text`, what the `ids` of each row stand for; null ids give null."""
    common.python_tasks(encoded.sparkSession)
    with open(model_path, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        data = _model_bytes(model.value)
        for ids in batches:
            yield ids.map(lambda x: joined(x, data), na_action="ignore")

    return encoded.withColumn("text", text("ids"))


def _lattice(model: bytes) -> Lattice:
    key = hash(model)
    return _lattices.get(key) or _lattices.setdefault(key, Lattice.of_model(model))


def encode_documents(docs: DataFrame, model_path: str, n: int = BEST) -> DataFrame:
    """The n best segmentations of every text (doc_id, text), fewer if there are no more.

    Returns doc_id, rank (from 1), score, and ids as little-endian 32-bit
    integers. Null counts as empty; an empty text has one empty segmentation.
    """
    common.python_tasks(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, columns = _lattice(model.value), ["doc_id", "rank", "score", "ids"]
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = lattice.encode(text or "", n)
                rows += [(doc_id, r, s, ids) for r, (s, ids) in enumerate(found, 1)]
                size += sum(len(ids) for _, ids in found)
                if size > _YIELD_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(encode, ENCODED)


def digest_segmentations(docs: DataFrame, model_path: str, n: int = BEST) -> DataFrame:
    """The n best segmentations as in encode_documents, each decoded again, with checksums in place of ids and texts.

    Returns doc_id, rank, score, pieces, ids_crc32 and text_crc32, the checksum
    of the text that comes back. Ids and texts never leave the tasks.
    """
    common.python_tasks(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, data = _lattice(model.value), _model_bytes(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for rank, (score, ids) in enumerate(lattice.encode(text or "", n), 1):
                    rows.append((doc_id, rank, score, len(ids) // 4, crc32(ids), crc32(joined(ids, data).encode())))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(digest, DIGESTS)


def best_segmentations(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The 3 best segmentations of all documents, checked by decoding them.

    `model_path` defaults to piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return digest_segmentations(common.documents(spark, data_dir), path)
