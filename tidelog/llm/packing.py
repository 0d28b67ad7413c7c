"""Packing of tokenised documents into training sequences.

Documents become token ids, long ones are cut at the sequence length, and the
pieces are packed by vector best fit: every open sequence has what is left of
three capacities (tokens, documents, attention cost), and a piece goes to the
sequence that it fits best in all of them together.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelog.llm import common

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Pieces packed together by one task. Each group leaves about one sequence
# that is not full, so a group should fill many hundred sequences.
PIECES_PER_GROUP = 8192
# Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 400_000
_BLOCK_CHARS = 1 << 20
# Characters of texts whose words are looked up together.
_TOGETHER_CHARS = 1 << 23
_MARKS = string.punctuation

# How a tokenizer normalises and splits texts whose words can be encoded one by one.
WORD_RULES = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"

_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit integers.

    A tokenizer with WORD_RULES never joins characters across a space or a
    newline, nor letters with other characters, and it ignores case. So each
    different run between spaces is looked up once for many texts, and only
    runs of letters that are new in any case and before any marks have to be
    encoded. Other tokenizers get each text whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        rules = json.loads(tokenizer_json)
        self.by_word = [rules.get("normalizer"), rules.get("pre_tokenizer")] == WORD_RULES
        self.known: dict[str, bytes] = {"": b""}  # runs as they stand in texts
        self.parts: dict[str, bytes] = {"": b""}  # lower-case letters, marks, and all other runs

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        if not self.by_word:
            for text in texts:
                yield array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            return
        together, chars = [], 0
        for text in texts:
            if together and chars + len(text) > _TOGETHER_CHARS:
                yield from self._by_word(together)
                together, chars = [], 0
            if len(text) > _TOGETHER_CHARS:
                yield b"".join(ids for block in _blocks(text) for ids in self._by_word([block]))
            else:
                together.append(text)
                chars += len(text)
        yield from self._by_word(together)

    def _by_word(self, texts: list[str]) -> Iterator[bytes]:
        runs = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = runs.values.dictionary_encode()
        ids = pa.array(self._look_up(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        # Arrow lays the ids of all runs end to end, so those of a text are one slice.
        at = np.frombuffer(ends, dtype=np.int64)[runs.offsets.to_numpy()].tolist() if texts else [0]
        data = memoryview(data or b"")
        for start, end in zip(at, at[1:]):
            yield bytes(data[start:end])

    def _look_up(self, words: list[str]) -> list[bytes]:
        found = [self.known.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        parts = [_parts(words[i]) for i in new]
        self._learn({p for pair in parts for p in pair})
        for i, (a, b) in zip(new, parts):
            found[i] = self.known[words[i]] = self.parts[a] + self.parts[b]
        return found

    def _learn(self, parts: set[str]) -> None:
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts = {"": b""}
        others = []
        for part in parts:
            if part not in self.parts:
                if part.isalpha() and part.islower() and is_normalized("NFC", part):
                    # Already what the tokenizer makes of its input, but for the alphabet of bytes.
                    tokens = self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(_BYTE_LETTERS))
                    self.parts[part] = array("I", [t.id for t in tokens]).tobytes()
                else:
                    others.append(part)
        for part, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.parts[part] = array("I", e.ids).tobytes()


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write printable bytes as they are and number the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in printable)}


_BYTE_LETTERS = _byte_letters()


def _parts(word: str) -> tuple[str, str]:
    """A word's lower-case letters and the marks after them; any other run as it is.

    A word goes to the tokenizer whole if its lower case has more than letters
    (as that of a dotted capital I), or a capital sigma, which Python writes
    in two ways.
    """
    letters = word.rstrip(_MARKS)
    lower = letters.lower()
    return (lower, word[len(letters):]) if letters.isalpha() and lower.isalpha() and "\u03a3" not in letters else (word, "")


def _blocks(text: str) -> Iterator[str]:
    """Cut a very long text at spaces, so that its words are never all held at once."""
    start = 0
    while len(text) - start > _BLOCK_CHARS:
        cut = text.find(" ", start + _BLOCK_CHARS)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def _encoder(tokenizer_json: str) -> WordEncoder:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's tokens into pieces of at most `sequence_tokens`.

    A document is its token ids followed by the end-of-document id, so a null
    or empty text is one piece of length 1. Returns one row per piece: doc_id,
    piece (from 0), start (ids of the document before it), length, and
    ids_crc32 over the little-endian 32-bit ids.
    """
    spark = docs.sparkSession
    common.python_tasks(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model.value)
        end = np.asarray([END_OF_DOCUMENT], dtype="<u4").tobytes()
        step = 4 * sequence_tokens
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all([text or "" for text in batch["text"]])):
                ids = memoryview(ids + end)
                rows += [(doc_id, at // step, at // 4, len(ids[at:at + step]) // 4, zlib.crc32(ids[at:at + step]))
                         for at in range(0, len(ids), step)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_fit(lengths: np.ndarray, tokens: int, documents: int | None = None, attention: int | None = None,
             rule: str = "norm", weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """Put pieces into sequences; returns each piece's sequence and offset.

    A piece of n tokens needs n tokens, one document and n * n attention cost.
    Pieces are placed from the longest down, each into an open sequence that
    still has room in every capacity: by rule "norm" the one where least is
    left over (weighted squares of the residuals), by rule "dot" the one whose
    residuals line up best with the piece (weighted dot product). If none has
    room, a new sequence is opened. Capacities left out do not bind.
    """
    full = np.array([tokens, documents or tokens, attention or tokens * tokens], dtype=float)
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    left = np.empty((len(lengths) + 1, 3))  # residual shares of each open sequence
    names, opened, in_use = np.empty(len(lengths) + 1, dtype=np.int64), 0, 0
    w = np.asarray(weights)
    smallest = lengths.min() / tokens if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / full
        if (need > 1 + 1e-12).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds an empty sequence")
        open_left = left[:in_use]
        fits = np.flatnonzero((open_left >= need - 1e-12).all(axis=1))
        if len(fits):
            rest = open_left[fits]
            at = fits[np.argmin(((rest - need) ** 2) @ w) if rule == "norm" else np.argmax(rest @ (w * need))]
        else:
            at, left[in_use], names[in_use] = in_use, 1.0, opened
            opened, in_use = opened + 1, in_use + 1
        sequence[i], offset[i] = names[at], round((1 - left[at, 0]) * tokens)
        left[at] -= need
        if left[at, 0] < smallest - 1e-12:  # nothing fits any more
            in_use -= 1
            left[at], names[at] = left[in_use], names[in_use]
    return sequence, offset


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
         max_attention: int | None = None, rule: str = "norm", per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Assign every piece a sequence_id and its offset there.

    Pieces are dealt by hash into groups of about `per_group`, and each group
    is packed on its own, so no task grows with the corpus.
    """
    groups = common.groups_for(pieces.count(), per_group)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable")
        at, offset = best_fit(group["length"].to_numpy(), sequence_tokens, max_documents, max_attention, rule)
        return group.assign(sequence_id=group["_group"] * (1 << 32) + at, offset=offset).drop(columns="_group")

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long"))
    return dealt.groupBy("_group").applyInPandas(fill, PACKED)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise and pack documents (doc_id, text) with the production settings.

    `tokenizer_path` defaults to word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(common.materialise(token_pieces(docs, path), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4096 tokens."""
    return pack_documents(common.documents(spark, data_dir))
